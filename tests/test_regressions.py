"""Small hand-built rows for values that are easy to get wrong."""

from cohortlens.functions.numeric import coerce_numeric
from cohortlens.operators.association import categorical_screening
from cohortlens.operators.enrichment import network_zone_month


def test_coverage_ignores_missing_reports_and_is_capped(spark):
    rows = [("Z1", "2024-01", None), ("Z2", "2024-01", None), ("Z2", "2024-01", 90.0), ("Z3", "2024-01", 104.0)]
    quality = spark.createDataFrame([(z, m, 1.0, 1, c, 1) for z, m, c in rows], "zona_id string, mes string, latencia_ms double, caidas bigint, cobertura_pct double, quejas bigint")
    zones = spark.createDataFrame([("Z1", "Sur", "rural")], "zona_id string, region string, tipo_zona string")
    found = {r["zona_id"]: r["coverage"] for r in network_zone_month(quality, zones).collect()}
    assert found == {"Z1": None, "Z2": 90.0, "Z3": 100.0}


def test_text_that_only_looks_like_a_number_is_null(spark):
    values = ["48", "48\n", "1e999", "-1e999", "1e3", "4 8", None]
    found = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").select("i", coerce_numeric("v").alias("n")).orderBy("i").collect()
    assert [r["n"] for r in found] == [48.0, None, None, None, 1000.0, None, None]


def test_screening_lists_a_variable_without_values(spark):
    table = spark.createDataFrame([("a", None, 0.0), ("b", None, 1.0), ("a", None, 0.0)], "x string, y string, ever_churn double")
    found = {r["variable"]: r["chi2"] for r in categorical_screening(table, ["x", "y"]).collect()}
    assert set(found) == {"x", "y"} and found["y"] is None and found["x"] is not None
