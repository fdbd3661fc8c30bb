"""Approximate analyses stay within their stated tolerances of the exact ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.plans import analyses
from cohortlens.plans.inputs import cleaned_customers, raw_customers, raw_panel


def _rank_window_ok(values, estimate, p, tolerance=0.01):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    target = int(np.ceil(p * n))
    ranks = np.nonzero(values == estimate)[0] + 1
    return ranks.size > 0 and np.min(np.abs(ranks - target)) <= tolerance * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_one_percent_of_rank(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = {r["variable"]: r for r in analyses.approx_describe_numeric(spark, data_dir).collect()}
    exact = {r["variable"]: r for r in analyses.describe_numeric_customers(spark, data_dir).collect()}
    cleaned = cleaned_customers(spark, data_dir).toPandas()
    for variable, row in approx.items():
        assert row["count"] == exact[variable]["count"] and row["mean"] == pytest.approx(exact[variable]["mean"], rel=1e-9)
        values = cleaned[variable].dropna().to_numpy()
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert _rank_window_ok(values, row[name], p), (variable, name)


def test_approx_group_medians_within_one_percent_of_rank(spark, sf001):
    approx = analyses.approx_group_medians(spark, sf001).collect()
    cleaned = cleaned_customers(spark, sf001).toPandas()
    for row in approx:
        group = cleaned[cleaned["tipo_zona"] == row["tipo_zona"]]
        for variable in ("ingreso_estimado", "num_lineas", "antiguedad_meses"):
            assert _rank_window_ok(group[variable].dropna().to_numpy(), row[variable], 0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_two_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = {r["tabla"]: r for r in analyses.approx_key_cardinality(spark, data_dir).collect()}
    for name, df in (("clientes", raw_customers(spark, data_dir)), ("churn_target", raw_panel(spark, data_dir))):
        exact = df.where(F.col("cliente_id").isNotNull()).select("cliente_id").distinct().count()
        assert approx[name]["filas"] == df.count()
        assert abs(approx[name]["clientes_unicos"] - exact) <= 0.02 * exact
