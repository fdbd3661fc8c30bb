"""Properties of the rank and quantile machinery against brute force on random inputs."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortlens.operators import ranks

values_strategy = st.lists(st.integers(min_value=-20, max_value=20), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=values_strategy)
def test_average_rank_matches_pandas(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double")
    got = {r["id"]: r["rank"] for r in ranks.average_rank(df, "v", ["id"]).collect()}
    expected = pd.Series(values, dtype="float64").rank(method="average")
    assert [got[i] for i in range(len(values))] == expected.tolist()
    n = len(values)
    assert sum(got.values()) == n * (n + 1) / 2


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=values_strategy, p=st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]))
def test_exact_quantiles_match_numpy(spark, values, p):
    df = spark.createDataFrame([("k", float(v)) for v in values], "k string, v double")
    got = ranks.exact_quantiles(df, ["k"], "v", {"q": p}).collect()[0]["q"]
    assert got == pytest.approx(float(np.quantile(np.array(values, dtype=float), p)), abs=1e-9)


def test_quantiles_do_not_depend_on_bucket_count(spark):
    rng = np.random.default_rng(7)
    vals = rng.integers(0, 500, size=3000).astype(float)
    df = spark.createDataFrame([("a" if i % 3 else "b", float(v)) for i, v in enumerate(vals)], "g string, v double")
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    counts = ranks.value_counts_table(df, ["g"], "v")
    one = ranks.cumulative_counts(counts, ["g"], "v", "t", n_buckets=1).select("g", "v", "cum").collect()
    many = ranks.cumulative_counts(counts, ["g"], "v", "t", n_buckets=13).select("g", "v", "cum").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))
    q = {r["g"]: r for r in ranks.exact_quantiles(df, ["g"], "v", probs).collect()}
    for g in ("a", "b"):
        sub = np.array([v for i, v in enumerate(vals) if ("a" if i % 3 else "b") == g])
        assert q[g]["q2"] == pytest.approx(float(np.quantile(sub, 0.5)))


def test_mann_whitney_statistics_are_complementary_and_rank_invariant(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(0, 1, 40), rng.normal(0.5, 1, 30)
    rows = [("v", 0.0, float(x)) for x in a] + [("v", 1.0, float(x)) for x in b]
    df = spark.createDataFrame(rows, "variable string, g double, x double")
    fwd = ranks.mann_whitney(df, ["variable"], "g", "x", 0.0, 1.0).collect()[0]
    rev = ranks.mann_whitney(df, ["variable"], "g", "x", 1.0, 0.0).collect()[0]
    assert fwd["statistic"] + rev["statistic"] == 40 * 30
    assert fwd["pvalue"] == pytest.approx(rev["pvalue"], abs=1e-12)
    brute = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert fwd["statistic"] == brute
    monotone = df.withColumn("x", F.exp(F.col("x")) * 3 + 1)
    assert ranks.mann_whitney(monotone, ["variable"], "g", "x", 0.0, 1.0).collect()[0]["pvalue"] == pytest.approx(
        fwd["pvalue"], abs=1e-12
    )


def test_exact_pvalue_matches_enumeration():
    from itertools import combinations

    for m, n in [(3, 4), (2, 7), (5, 5), (1, 9)]:
        total = 0
        dist = {}
        for pos in combinations(range(m + n), m):
            u = sum(p - i for i, p in enumerate(pos))
            dist[u] = dist.get(u, 0) + 1
            total += 1
        for u in range(m * n + 1):
            small = min(u, m * n - u)
            expected = min(1.0, 2 * sum(c for k, c in dist.items() if k <= small) / total)
            assert ranks.mann_whitney_exact_pvalue(m, n, u) == pytest.approx(expected, abs=1e-12)


def test_exact_pvalue_needs_no_memory_for_a_large_sample():
    # With one value against n, U is uniform on 0..n.
    n = 10**9
    assert ranks.mann_whitney_exact_pvalue(1, n, n // 4) == pytest.approx(0.5, rel=1e-6)
    assert 0 < ranks.mann_whitney_exact_pvalue(8, n, n) < 1e-4


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    rows = [("g%d" % (i % 3), float(v)) for i, v in enumerate(rng.integers(0, 50, 500))]
    a = spark.createDataFrame(rows, "g string, v double").repartition(1)
    b = spark.createDataFrame(rows, "g string, v double").repartition(7)
    ka = ranks.kruskal_wallis(a, "g", "v", ["g0", "g1", "g2"]).collect()[0]
    kb = ranks.kruskal_wallis(b, "g", "v", ["g0", "g1", "g2"]).collect()[0]
    assert ka["h"] == pytest.approx(kb["h"], abs=1e-12) and ka["tie_term"] == kb["tie_term"]


def test_forced_buckets_give_the_same_tests_and_quantiles(spark):
    rng = np.random.default_rng(5)
    rows = [("v%d" % (i % 2), float(i % 3 == 0), float(x)) for i, x in enumerate(rng.integers(0, 300, 2000))]
    df = spark.createDataFrame(rows, "variable string, g double, x double")
    def run():
        mw = ranks.mann_whitney(df, ["variable"], "g", "x", 0.0, 1.0).orderBy("variable").collect()
        q = ranks.exact_quantiles(df, ["variable", "g"], "x", {"m": 0.5}, cut_keys=["variable"]).orderBy("variable", "g").collect()
        return [(r["statistic"], r["pvalue"]) for r in mw], [r["m"] for r in q]
    single = run()
    spark.conf.set(ranks.BUCKET_BYTES_CONF, "1")
    try:
        bucketed = run()
    finally:
        spark.conf.unset(ranks.BUCKET_BYTES_CONF)
    assert bucketed[1] == single[1]
    for (u1, p1), (u2, p2) in zip(single[0], bucketed[0]):
        assert u1 == u2 and p1 == pytest.approx(p2, abs=1e-12)


def _brute_chi2(table):
    rows = [sum(r) for r in table]
    cols = [sum(c) for c in zip(*table)]
    live_rows = [i for i, r in enumerate(rows) if r > 0]
    live_cols = [j for j, c in enumerate(cols) if c > 0]
    n = sum(rows)
    r, k = len(live_rows), len(live_cols)
    dof = (r - 1) * (k - 1)
    if dof == 0:
        return 0.0, dof
    total = 0.0
    for i in live_rows:
        for j in live_cols:
            e = rows[i] * cols[j] / n
            d = abs(table[i][j] - e)
            if dof == 1:
                d = max(d - 0.5, 0.0)
            total += d * d / e
    return total, dof


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    table=st.integers(min_value=2, max_value=4).flatmap(
        lambda r: st.integers(min_value=2, max_value=4).flatmap(
            lambda k: st.lists(st.lists(st.integers(min_value=0, max_value=12), min_size=k, max_size=k), min_size=r, max_size=r)
        )
    )
)
def test_chi_square_matches_brute_force_over_all_cells(spark, table):
    from cohortlens.operators import association

    rows = [(f"r{i}", f"c{j}") for i, row in enumerate(table) for j, n in enumerate(row) for _ in range(n)]
    if not rows:
        return
    df = spark.createDataFrame(rows, "x string, y string")
    got = association.chi_square_test(df, "x", "y").collect()[0]
    expected, dof = _brute_chi2(table)
    assert got["dof"] == dof
    assert got["chi2"] == pytest.approx(expected, rel=1e-9, abs=1e-9)
