"""Cox proportional hazards on durations of whole months.

Breslow's likelihood needs, for each month in which customers leave, sums over
all customers still there. Durations take few values, so one pass adds up the
sums per duration in every task and Spark adds the tasks together; running
totals over the durations then give the risk sets. A fit takes a handful of such
passes, and nothing that grows with the customers reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.cohort import as_text, long_levels
from cohortlens.operators.ranks import rank_table
from cohortlens.sources.storage import stored

MAX_STEPS = 30
Z_95 = 1.959963984540054
RATIOS = "variable string, level string, n_customers bigint, n_churn bigint, hazard_ratio double, low double, high double"


def _level_counts(customers: DataFrame, categories: Sequence[str]) -> dict[tuple[str, str], tuple[int, int]]:
    """Customers and churners of each level; categories have few levels."""
    counts = long_levels(customers, categories, ["churned"]).groupBy("variable", "level").agg(F.count(F.lit(1)), F.count_if("churned"))
    return {(variable, level): (n, left) for variable, level, n, left in counts.collect()}


def _with_rank_share(customers: DataFrame, column: str) -> DataFrame:
    """A number replaced by its mean rank divided by the number of customers."""
    ranks = rank_table(customers.select(F.lit("all").alias("every"), column), ["every"], column)
    return customers.join(ranks.select(column, (F.col("rank") / F.col("n")).alias("__share")), column).withColumn(column, F.col("__share")).drop("__share")


def _passes(design: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood, its gradient and the information at ``beta``."""
    p = len(beta)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.asarray(batch["x"].flatten()).reshape(-1, p)
            duration, churned = np.asarray(batch["duration"]), np.asarray(batch["churned"].cast(pa.float64()))
            weight = np.exp(x @ beta)
            for d in np.unique(duration):
                at = duration == d
                xd, wd = x[at], weight[at]
                part = np.concatenate([[churned[at].sum(), wd.sum()], churned[at] @ xd, wd @ xd, ((xd * wd[:, None]).T @ xd).ravel()])
                total[int(d)] = total.get(int(d), 0) + part
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([t.tolist() for t in total.values()], pa.list_(pa.float64()))], names=["duration", "sums"])

    added = design.mapInArrow(sums, "duration long, sums array<double>").groupBy("duration").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
    rows = np.array([r.sums.toArray() for r in sorted(added.collect(), key=lambda r: -r.duration)])
    events, left = rows[:, 0], rows[:, 2 : 2 + p]
    at_risk = np.cumsum(np.delete(rows, np.r_[0, 2 : 2 + p], axis=1), axis=0)  # longest durations first
    s0, s1, s2 = at_risk[:, 0], at_risk[:, 1 : 1 + p], at_risk[:, 1 + p :].reshape(-1, p, p)
    mean = s1 / s0[:, None]
    information = np.einsum("d,dij->ij", events, s2 / s0[:, None, None] - mean[:, :, None] * mean[:, None, :])
    return float(left.sum(0) @ beta - events @ np.log(s0)), left.sum(0) - events @ mean, information


def fit_hazards(design: DataFrame, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors by Newton's method; NaN where the data don't determine them.

    ``design`` has ``x`` (``p`` numbers), ``duration`` and ``churned``.
    """
    beta, step = np.zeros(p), np.zeros(p)
    likelihood, gradient, information = _passes(design, beta)
    for _ in range(MAX_STEPS):
        step = np.linalg.pinv(information, rcond=1e-10, hermitian=True) @ gradient
        found = _passes(design, beta + step)
        while found[0] < likelihood - 1e-9 * abs(likelihood) and np.abs(step).max() > 1e-9:
            step /= 2
            found = _passes(design, beta + step)
        done = abs(found[0] - likelihood) <= 1e-13 * abs(likelihood) or np.abs(step).max() < 1e-8
        beta, (likelihood, gradient, information) = beta + step, found
        if done:
            break
    size, direction = np.linalg.eigh(information)
    flat = size <= 1e-9 * max(size.max(), 1e-300)
    undetermined = np.abs(direction[:, flat]).max(axis=1, initial=0) > 1e-6
    error = np.sqrt(np.diag((direction[:, ~flat] / size[~flat]) @ direction[:, ~flat].T))
    return np.where(undetermined, np.nan, beta), np.where(undetermined, np.nan, error)


def hazard_ratios(customers: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """How much each attribute hastens (above 1) or delays leaving, all others being equal.

    ``customers`` has ``duration``, ``churned`` and the attributes. Rows that lack
    one are left out, then those with a level that nobody leaves from. Numbers
    count by rank, from lowest to highest; levels are compared with the most
    frequent one (the first by name if tied). Returns one row per number and
    level; estimates that the data don't determine are NULL.
    """
    spark = customers.sparkSession
    whole = stored(customers.select("duration", "churned", *numbers, *categories).dropna(), "complete-customers")
    idle = [key for key, (_, left) in _level_counts(whole, categories).items() if not left]
    for variable in {v for v, _ in idle}:
        whole = whole.where(~as_text(variable).isin([level for v, level in idle if v == variable]))
    counts = _level_counts(whole, categories)
    base = {v: min((-n, level) for (w, level), (n, _) in counts.items() if w == v)[1] for v in {v for v, _ in counts}}
    terms = [(v, level) for v, level in sorted(counts) if base[v] != level]
    n_customers, n_churn = whole.agg(F.count(F.lit(1)), F.count_if("churned")).first()
    ratios: dict[tuple[str, str], tuple] = {}
    if n_churn:
        ranked = whole
        for column in numbers:
            ranked = _with_rank_share(ranked, column)
        x = F.array(*[F.col(c) for c in numbers], *[(as_text(v) == level).cast("double") for v, level in terms])
        design = stored(ranked.select(x.alias("x"), "duration", "churned"), "hazard-design")
        for key, b, e in zip([(c, "") for c in numbers] + terms, *fit_hazards(design, len(numbers) + len(terms))):
            if not np.isnan(b):
                ratios[key] = tuple(float(np.exp(v)) for v in (b, b - Z_95 * e, b + Z_95 * e))
        ratios |= {(v, level): (1.0, None, None) for v, level in base.items()}
    rows = [(c, "", n_customers, n_churn) for c in numbers] + [(*key, *counts[key]) for key in sorted(counts)]
    return spark.createDataFrame([(*row, *ratios.get(row[:2], (None, None, None))) for row in rows], RATIOS)
