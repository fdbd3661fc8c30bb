"""Reference SQL for the analyses, written for DuckDB over the same tables.

Each analysis with a SQL statement of what it returns has a file
``sql/<analysis name>.sql``. A ``{{name}}`` placeholder includes another file's
text, so shared steps (cleaning, the panel rollup) are written once. The SQL is
an independent statement of each result, used to test the Spark plans; it
states results row by row and is not meant to run at scale.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{([a-z0-9_]+)\}\}")


@cache
def _raw(name: str) -> str:
    return resources.files("cohortlens.plans").joinpath("sql", f"{name}.sql").read_text()


def sql_text(name: str) -> str:
    """The SQL of one analysis with every ``{{include}}`` expanded."""
    return _PLACEHOLDER.sub(lambda m: "\n" + sql_text(m.group(1)) + "\n", _raw(name))


# Fragments that are building blocks, not analyses of their own.
_FRAGMENTS = {"upper_gamma_q", "dated_labels", "exposed_months", "customer_churn_labels"}


def oracle_queries() -> dict[str, str]:
    """Analysis name to its expanded reference SQL."""
    folder = resources.files("cohortlens.plans").joinpath("sql")
    names = sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
    return {n: sql_text(n) for n in names if n not in _FRAGMENTS}
