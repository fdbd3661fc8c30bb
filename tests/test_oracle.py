"""Each analysis against its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from cohortlens.plans.catalog import analyses_by_name
from cohortlens.plans.oracle import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_analysis_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    columns, expected = duckdb_rows(data_dir, oracle_queries()[name])
    result = analyses_by_name()[name](spark, data_dir)
    assert result.columns == columns
    assert_same_rows([tuple(r) for r in result.collect()], expected, rel=1e-7, abs_tol=1e-7)
