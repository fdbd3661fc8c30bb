"""Known values computed from the published formulas on small hand-built inputs."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import association, distribution, profile, ranks
from cohortlens.operators.cleaning import iqr_outlier_flags


def _values(spark, values, name="x"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} double")


def test_describe_numeric_interpolates_quartiles(spark):
    df = _values(spark, [1, 2, 3, 4, 5, 6, 7, 100, None])
    r = profile.describe_numeric(df, ["x"]).collect()[0]
    assert (r["count"], r["mean"], r["min"], r["max"]) == (8, 16.0, 1.0, 100.0)
    assert r["std"] == pytest.approx(34.0, abs=1e-9)
    assert (r["q25"], r["q50"], r["q75"]) == (2.75, 4.5, 6.25)


def test_box_stats_and_outlier_flags(spark):
    df = _values(spark, [1, 2, 3, 4, 5, 6, 7, 100, None])
    b = distribution.box_stats(df, [], "x").collect()[0]
    assert (b["q1"], b["median"], b["q3"]) == (2.75, 4.5, 6.25)
    assert (b["whisker_low"], b["whisker_high"], b["n_outliers"], b["n"]) == (1.0, 7.0, 1, 8)
    text = spark.createDataFrame(
        [(str(i), str(v) if v is not None else None) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 100, None])],
        "id string, x string",
    )
    flags = {r["id"]: r["is_outlier"] for r in iqr_outlier_flags(text, "x", ["id"]).collect()}
    assert [k for k, v in flags.items() if v] == ["7"] and flags["8"] is False


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (4.0, 4.0), (7.0, None)], "a double, b double")
    r = {(x["var_x"], x["var_y"]): x["r"] for x in association.correlation_matrix(df, ["a", "b"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.928571429, abs=1e-9)
    assert r[("b", "a")] == r[("a", "b")] and r[("a", "a")] == 1.0


def _table(spark, counts):
    rows = []
    for i, row in enumerate(counts):
        for j, n in enumerate(row):
            rows += [(f"r{i}", f"c{j}")] * n
    return spark.createDataFrame(rows, "x string, y string")


def test_chi_square_yates_on_two_by_two(spark):
    r = association.chi_square_test(_table(spark, [[10, 20], [30, 40]]), "x", "y").collect()[0]
    assert r["dof"] == 1 and r["n"] == 100
    assert r["chi2"] == pytest.approx(0.446428571, abs=1e-9)
    assert r["pvalue"] == pytest.approx(0.504035866, abs=1e-9)
    assert r["cramers_v"] == pytest.approx(0.066815310, abs=1e-9)


def test_chi_square_correction_clamps_at_zero(spark):
    r = association.chi_square_test(_table(spark, [[5, 5], [5, 6]]), "x", "y").collect()[0]
    assert (r["chi2"], r["pvalue"], r["cramers_v"]) == (0.0, 1.0, 0.0)


def test_chi_square_counts_empty_cells(spark):
    r = association.chi_square_test(_table(spark, [[10, 20], [20, 20], [30, 0]]), "x", "y").collect()[0]
    assert r["dof"] == 2
    assert r["chi2"] == pytest.approx(30.555555556, abs=1e-8)
    assert r["pvalue"] == pytest.approx(2.317103405e-7, rel=1e-8)
    assert r["cramers_v"] == pytest.approx(0.552770798, abs=1e-9)


def test_chi_square_yates_with_empty_cell(spark):
    # 2 x 2 with one empty cell: brute force with the correction over all four cells.
    counts = [[7, 0], [3, 5]]
    r = association.chi_square_test(_table(spark, counts), "x", "y").collect()[0]
    n = 15
    rt, ct = [7, 8], [10, 5]
    expected = sum(
        max(abs(counts[i][j] - rt[i] * ct[j] / n) - 0.5, 0) ** 2 / (rt[i] * ct[j] / n) for i in range(2) for j in range(2)
    )
    assert r["chi2"] == pytest.approx(expected, abs=1e-12)


def test_kruskal_wallis_with_ties(spark):
    rows = [("a", float(v)) for v in [1, 2, 2, 4]] + [("b", float(v)) for v in [2, 5, 6]] + [("c", float(v)) for v in [6, 7, 8, 9]]
    df = spark.createDataFrame(rows, "g string, v double")
    per_group, per_key = ranks.rank_sums(df.withColumn("k", F.lit(1)), ["k"], "g", "v")
    sums = {r["g"]: r["r_g"] for r in per_group.collect()}
    assert sums == {"a": 12.0, "b": 16.5, "c": 37.5}
    r = ranks.kruskal_wallis(df, "g", "v", ["a", "b", "c"]).collect()[0]
    assert r["tie_term"] == 30.0 and r["n"] == 11 and r["dof"] == 2
    assert r["h"] == pytest.approx(7.656976744, abs=1e-9)
    assert r["pvalue"] == pytest.approx(0.021742457, abs=1e-9)


def test_kruskal_wallis_null_when_a_listed_group_is_empty(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("x", 3.0)], "g string, v double")
    r = ranks.kruskal_wallis(df, "g", "v", ["a", "b", "c"]).collect()[0]
    assert r["h"] is None and r["pvalue"] is None and r["n"] == 2


def _mw(spark, g0, g1):
    rows = [("v", 0.0, float(x)) for x in g0] + [("v", 1.0, float(x)) for x in g1]
    df = spark.createDataFrame(rows, "variable string, g double, x double")
    return ranks.mann_whitney(df, ["variable"], "g", "x", 0.0, 1.0).collect()[0]


def test_mann_whitney_with_ties_uses_normal_form(spark):
    r = _mw(spark, [1, 2, 2, 4, 7], [2, 5, 6, 8, 9, 9])
    assert r["statistic"] == 5.0 and r["method"] == "asymptotic"
    assert r["pvalue"] == pytest.approx(0.079343683, abs=1e-9)


def test_mann_whitney_exact_for_small_samples(spark):
    r = _mw(spark, [1, 2, 4], [3, 5, 6, 7])
    assert r["statistic"] == 1.0 and r["method"] == "exact"
    assert r["pvalue"] == pytest.approx(4 / 35, abs=1e-12)


def test_mann_whitney_all_tied_and_empty(spark):
    assert _mw(spark, [3] * 10, [3] * 10)["pvalue"] == 1.0
    rows = [("v", 0.0, 1.0), ("v", 0.0, 2.0)]
    df = spark.createDataFrame(rows, "variable string, g double, x double")
    r = ranks.mann_whitney(df, ["variable"], "g", "x", 0.0, 1.0).collect()[0]
    assert r["pvalue"] is None


def test_histogram_edges_and_closed_last_bin(spark):
    h = distribution.histogram(_values(spark, [0, 1, 2, 3, 4, 5, 10]), "x", 5).collect()
    assert [r["lower"] for r in h] == [0.0, 2.0, 4.0, 6.0, 8.0]
    assert h[-1]["upper"] == 10.0
    assert [r["n"] for r in h] == [2, 2, 2, 0, 1]


def test_histogram_constant_column(spark):
    h = distribution.histogram(_values(spark, [3, 3]), "x", 2).collect()
    assert [(r["lower"], r["upper"], r["n"]) for r in h] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_histogram_matches_numpy_on_fractional_edges(spark):
    import numpy as np

    values = [i / 10 for i in range(11)]
    h = distribution.histogram(_values(spark, values), "x", 10).collect()
    counts, edges = np.histogram(values, bins=10)
    assert [r["n"] for r in h] == counts.tolist()
    assert [r["lower"] for r in h] == pytest.approx(edges[:-1].tolist(), abs=0)


def test_kde_scott_bandwidth(spark):
    curve = distribution.kde_curve(_values(spark, [1, 2, 3, 4]), "x", points=200, scale_bins=20).collect()
    assert len(curve) == 200
    assert curve[0]["x"] == 1.0 and curve[-1]["x"] == 4.0
    assert curve[0]["density"] == pytest.approx(0.175945047, abs=1e-9)
    # f(2.5) lies between grid points; evaluate on a 3-point grid whose middle point is 2.5.
    mid = distribution.kde_curve(_values(spark, [1, 2, 3, 4]), "x", points=3).collect()[1]
    assert mid["x"] == 2.5 and mid["density"] == pytest.approx(0.241864668, abs=1e-9)
