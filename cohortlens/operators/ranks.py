"""Average ranks, exact quantiles and the rank-sum tests built on them.

Everything here starts from counts per distinct value, so repeated values and a
hot group collapse before any ordering happens. A global ordering is needed for
ranks and exact quantiles; a window over one unpartitioned sort would run as a
single task, so the ordering is split into value buckets instead:

1. Approximate cut points per variable (``percentile_approx`` over the distinct
   values, a few numbers per variable) are computed once per query execution
   as a scalar subquery, so every branch of the plan and every retried task
   sees the same buckets. They only balance the work; results do not depend
   on them. The number of buckets follows the estimated input size, so small
   inputs use a single ordered window and skip the cuts.
2. A running sum of counts is taken within each (key, bucket), in parallel.
3. Each bucket's total (one row per key and bucket) gives the offset of all
   earlier buckets through a small window, joined back.

Then for a value with count t: ``cum`` = rows with a value <= it, ``below`` =
``cum - t`` and the mean rank of its ties is ``below + (t + 1) / 2``.

Tie terms are computed in double: the cube of a count in the millions
overflows a long.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.pvalues import chi2_upper_tail, normal_two_sided
from cohortlens.operators.scalar import with_scalar_columns


# Target bytes of distinct-value counts per bucket; the bucket count grows with the input.
# The estimate follows compressed files, about 3 bytes a value, so this is some 2 million values.
BUCKET_BYTES_CONF = "cohortlens.rank.bucketBytes"
DEFAULT_BUCKET_BYTES = 6 * 1024 * 1024


def estimated_size_in_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame's optimized plan, without running it."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bucket_count(df: DataFrame) -> int:
    """Buckets for ordering ``df``: one per ``cohortlens.rank.bucketBytes`` of estimated size.

    Capped by ``spark.sql.shuffle.partitions``; small inputs get one bucket and
    skip the cut computation entirely.
    """
    conf = df.sparkSession.conf
    parts = max(1, int(conf.get("spark.sql.shuffle.partitions", "200")))
    target = max(1, int(conf.get(BUCKET_BYTES_CONF, str(DEFAULT_BUCKET_BYTES))))
    size = estimated_size_in_bytes(df)
    if size is None:
        return parts
    return max(1, min(parts, -(-size // target)))


def _with_bucket(df: DataFrame, value: str, cut_keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Add ``__b``: how many approximate cut points lie strictly below the value.

    The cuts are computed in the same query as a scalar subquery (one array per
    cut key in a map), which Spark evaluates once per execution, so every
    branch and every retried task sees the same buckets. The count of cuts
    below the value is a binary search over the sorted array, one column per
    halving step.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = max(1000, 20 * n_buckets)
    v = F.col(value).cast("double")
    cuts_of = F.array_sort(F.array_distinct(F.percentile_approx(v, probs, accuracy)))
    empty = F.array().cast("array<double>")
    if cut_keys:
        key = F.struct(*[F.col(k) for k in cut_keys])
        table = df.groupBy(*cut_keys).agg(cuts_of.alias("__cuts")).agg(
            F.map_from_entries(F.collect_list(F.struct(F.struct(*[F.col(k) for k in cut_keys]), F.col("__cuts"))))
        )
        cuts = F.coalesce(F.element_at(table.scalar(), key), empty)
    else:
        cuts = F.coalesce(df.agg(cuts_of).scalar(), empty)
    out = df.withColumn("__cuts", cuts).withColumn("__b", F.lit(0))
    step = 1
    while step * 2 <= n_buckets:
        step *= 2
    while step >= 1:
        probe = F.col("__b") + F.lit(step)
        out = out.withColumn(
            "__b",
            F.when((probe <= F.size("__cuts")) & (F.element_at("__cuts", probe) < v), probe).otherwise(F.col("__b")),
        )
        step //= 2
    return out.drop("__cuts")


def cumulative_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str = "t",
    cut_keys: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Add ``cum``, ``below`` and ``n`` to a table of counts per (keys, distinct value).

    ``cum`` is the number of rows in the key with a value at most this one,
    ``below`` the number strictly smaller and ``n`` the key's total. ``cut_keys``
    (a subset of ``keys`` with few values, such as the variable name) chooses
    per-variable bucket cuts; other keys share them.
    """
    keys = list(keys)
    n_buckets = bucket_count(counts) if n_buckets is None else n_buckets
    if n_buckets <= 1:
        ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        whole = Window.partitionBy(*keys)
        return (
            counts.withColumn("cum", F.sum(weight).over(ordered))
            .withColumn("n", F.sum(weight).over(whole))
            .withColumn("below", F.col("cum") - F.col(weight))
        )
    bucketed = _with_bucket(counts, value, list(cut_keys), n_buckets)
    within = Window.partitionBy(*keys, "__b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = bucketed.withColumn("__cum_in", F.sum(weight).over(within))
    totals = running.groupBy(*keys, "__b").agg(F.max("__cum_in").alias("__bt"))
    earlier = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys,
        "__b",
        F.coalesce(F.sum("__bt").over(earlier), F.lit(0)).alias("__off"),
        F.sum("__bt").over(whole).alias("n"),
    )
    return (
        running.join(offsets, on=[*keys, "__b"], how="inner")
        .withColumn("cum", F.col("__off") + F.col("__cum_in"))
        .withColumn("below", F.col("cum") - F.col(weight))
        .drop("__b", "__cum_in", "__off")
    )


def value_counts_table(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per (keys, distinct non-NULL value) as ``t``."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("t"))
    )


def rank_table(
    df: DataFrame, keys: Sequence[str], value: str, cut_keys: Sequence[str] = ()
) -> DataFrame:
    """One row per (keys, distinct value): ``t``, ``n``, ``cum``, ``below`` and mean ``rank``."""
    ranked = cumulative_counts(value_counts_table(df, keys, value), keys, value, "t", cut_keys)
    return ranked.withColumn("rank", F.col("below") + (F.col("t") + F.lit(1.0)) / F.lit(2.0))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Mapping[str, float],
    cut_keys: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolated quantiles per key, exact, without holding a group in memory.

    For position ``h = (n - 1) p`` the result interpolates between the values at
    zero-based positions ``floor(h)`` and ``ceil(h)``, read off the cumulative
    counts. Returns ``keys``, ``n`` and one column per entry of ``probs``; keys
    with no non-NULL value are absent.
    """
    keys = list(keys)
    cc = cumulative_counts(value_counts_table(df, keys, value), keys, value, "t", cut_keys)
    aggs = [F.max("n").alias("n")]
    v = F.col(value).cast("double")
    for name, p in probs.items():
        h = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        for side, pos in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("below") <= pos) & (pos < F.col("cum"))
            aggs.append(F.max(F.when(hit, v)).alias(f"__{name}_{side}"))
    grouped = cc.groupBy(*keys).agg(*aggs)
    quantile_columns = []
    for name, p in probs.items():
        h = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        lo, hi = F.col(f"__{name}_lo"), F.col(f"__{name}_hi")
        quantile_columns.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return grouped.select(*keys, "n", *quantile_columns)


def average_rank(df: DataFrame, value: str, carry: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Every row with a non-NULL value, with its mean rank among all such rows (per key).

    Ranks are computed once per distinct value and joined back on the value; a
    value shared by a large share of rows is a skewed join key, which adaptive
    execution splits because the rank side holds that value once.
    """
    keys = list(keys)
    ranks = rank_table(df, keys, value).select(*keys, value, "rank")
    rows = df.where(F.col(value).isNotNull()).select(*keys, *carry, value)
    return rows.join(ranks, on=[*keys, value], how="inner").select(*keys, *carry, value, "rank")


def rank_sums(
    df: DataFrame,
    keys: Sequence[str],
    group: str,
    value: str,
    cut_keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Pooled-rank sums per group and tie statistics per key.

    Returns (per_group, per_key): ``per_group`` has keys, group, ``n_g`` and
    ``r_g`` (sum of mean ranks); ``per_key`` has keys, ``n`` and ``tie_term`` =
    sum of t^3 - t over tie groups.
    """
    keys = list(keys)
    cg = (
        df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
        .groupBy(*keys, group, value)
        .agg(F.count(F.lit(1)).alias("t_g"))
    )
    pooled = cg.groupBy(*keys, value).agg(F.sum("t_g").alias("t"))
    ranks = cumulative_counts(pooled, keys, value, "t", cut_keys).withColumn(
        "rank", F.col("below") + (F.col("t") + F.lit(1.0)) / F.lit(2.0)
    )
    per_key = ranks.groupBy(*keys).agg(
        F.sum("t").alias("n"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t").cast("double")).alias("tie_term"),
    )
    per_group = (
        cg.join(ranks.select(*keys, value, "rank"), on=[*keys, value], how="inner")
        .groupBy(*keys, group)
        .agg(F.sum("t_g").alias("n_g"), F.sum(F.col("t_g") * F.col("rank")).alias("r_g"))
    )
    return per_group, per_key


def kruskal_wallis(df: DataFrame, group: str, value: str, levels: Sequence[str]) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across the listed groups, one row.

    Rows outside ``levels`` are removed before ranking. H and the p-value are
    NULL when a listed group is empty or every value is equal.
    """
    levels = list(levels)
    kept = df.where(F.col(group).isin(levels) & F.col(value).isNotNull()).select(
        F.lit(1).alias("__k"), group, value
    )
    per_group, per_key = rank_sums(kept, ["__k"], group, value)
    totals = per_key.select("n", "tie_term")
    n = F.col("n").cast("double")
    spread = with_scalar_columns(per_group.drop("__k"), totals).agg(
        F.count(F.lit(1)).alias("__groups"),
        F.sum(F.col("n_g") * F.pow(F.col("r_g") / F.col("n_g") - (n + F.lit(1.0)) / F.lit(2.0), 2)).alias("__ss"),
    )
    joined = with_scalar_columns(spread, totals)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    denom = F.lit(1.0) - F.col("tie_term") / (F.pow(n, 3) - n)
    valid = (F.col("__groups") == F.lit(len(levels))) & (denom > F.lit(1e-15)) & (n > 1)
    h = F.when(valid, (F.lit(12.0) / (n * (n + F.lit(1.0))) * F.col("__ss")) / denom)
    dof = F.lit(len(levels) - 1).cast("bigint")
    return joined.select(
        h.alias("h"),
        dof.alias("dof"),
        F.when(valid, chi2_upper_tail(h, dof)).alias("pvalue"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("tie_term"), F.lit(0.0)).alias("tie_term"),
    )


def _exact_pvalue_function():
    """Build the exact two-sided Mann-Whitney p-value as a self-contained function.

    It is defined in a closure so that Spark ships it to Python workers by
    value, without the workers having to import this package.
    """
    from math import comb, lcm

    def partitions_up_to(m: int):
        # Counts the partitions of all numbers <= t into parts <= m, whose series is
        # 1 / ((1 - q)(1 - q)(1 - q^2)...(1 - q^m)). Over the common denominator
        # (1 - q^L)^(m + 1), L = lcm(1..m), its numerator is a short polynomial, so
        # memory depends on m alone.
        period = lcm(*range(1, m + 1))
        poly = np.zeros((m + 1) * period + 1, dtype=object)
        poly[0] = 1
        for part in (1, *range(1, m + 1)):
            poly[period:] = poly[period:] - poly[:-period].copy()
            for start in range(part):
                poly[start::part] = np.cumsum(poly[start::part])

        def count(t: int) -> int:
            at = range(t % period, min(t, len(poly) - 1) + 1, period)
            return sum(poly[j] * comb((t - j) // period + m, m) for j in at)

        return count

    def count_u_at_most(m: int, n: int, u: int) -> int:
        # Arrangements of samples of sizes m <= n with U <= u: coefficients up to degree u of
        # the product of (1 - q^(n + i)) / (1 - q^i) for i = 1..m. The numerator is
        # multiplied out into signed powers, of which few are at most u.
        powers = {0: 1}
        for i in range(1, m + 1):
            for power, sign in list(powers.items()):
                if power + n + i <= u:
                    powers[power + n + i] = powers.get(power + n + i, 0) - sign
        count = partitions_up_to(m)
        return sum(sign * count(u - power) for power, sign in powers.items())

    def exact_pvalue(n0: int, n1: int, u0: float) -> float:
        m, n = sorted((int(n0), int(n1)))
        u_small = int(round(min(u0, n0 * n1 - u0)))
        return min(1.0, 2 * count_u_at_most(m, n, u_small) / comb(m + n, m))

    return exact_pvalue


mann_whitney_exact_pvalue = _exact_pvalue_function()
mann_whitney_exact_pvalue.__doc__ = "Two-sided exact p-value of U without ties: min(1, 2 P(U <= min(U0, U1)))."


def _exact_pvalue_udf():
    exact_pvalue = _exact_pvalue_function()

    def compute(n0: pd.Series, n1: pd.Series, u0: pd.Series) -> pd.Series:
        return pd.Series([exact_pvalue(a, b, u) for a, b, u in zip(n0, n1, u0)], dtype="float64")

    return F.pandas_udf(compute, "double")


# Samples at most this small, without ties, use the exact distribution of U.
EXACT_MAX_SIZE = 8


def mann_whitney(df: DataFrame, keys: Sequence[str], group: str, value: str, first, second) -> DataFrame:
    """Two-sided Mann-Whitney U per key between ``group == first`` and ``group == second``.

    ``statistic`` is U of the first sample. With no ties and a sample of at most
    eight values the p-value is exact; otherwise it is the normal approximation
    with continuity correction and tie-corrected variance. All values tied gives
    p = 1; an empty sample gives NULL.
    """
    keys = list(keys)
    kept = df.where(F.col(group).isin([first, second]))
    per_group, per_key = rank_sums(kept, keys, group, value, cut_keys=keys)
    g = per_group.groupBy(*keys).agg(
        F.sum(F.when(F.col(group) == F.lit(first), F.col("n_g"))).alias("n0"),
        F.sum(F.when(F.col(group) == F.lit(second), F.col("n_g"))).alias("n1"),
        F.sum(F.when(F.col(group) == F.lit(first), F.col("r_g"))).alias("r0"),
    )
    s = per_key.join(g, keys, "inner")
    n0 = F.coalesce(F.col("n0"), F.lit(0)).cast("double")
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("double")
    nn = n0 + n1
    u0 = F.col("r0") - n0 * (n0 + F.lit(1.0)) / F.lit(2.0)
    sigma = F.sqrt(n0 * n1 / F.lit(12.0) * ((nn + F.lit(1.0)) - F.col("tie_term") / (nn * (nn - F.lit(1.0)))))
    z = F.greatest(F.abs(F.col("statistic") - n0 * n1 / F.lit(2.0)) - F.lit(0.5), F.lit(0.0)) / F.col("__sigma")
    with_u = s.select(
        *keys,
        F.col("n0").cast("bigint").alias("n0"),
        F.col("n1").cast("bigint").alias("n1"),
        F.col("tie_term"),
        u0.alias("statistic"),
        sigma.alias("__sigma"),
    )
    empty = (F.coalesce(F.col("n0"), F.lit(0)) == 0) | (F.coalesce(F.col("n1"), F.lit(0)) == 0)
    exact = (F.col("tie_term") == 0) & (F.least(F.col("n0"), F.col("n1")) <= F.lit(EXACT_MAX_SIZE)) & ~empty
    asymptotic = (
        with_u.where(~exact | empty)
        .withColumn(
            "pvalue",
            F.when(empty, F.lit(None).cast("double"))
            .when(F.col("__sigma") <= F.lit(0.0), F.lit(1.0))
            .otherwise(normal_two_sided(z)),
        )
        .withColumn("method", F.when(empty, F.lit(None).cast("string")).otherwise(F.lit("asymptotic")))
    )
    exact_rows = (
        with_u.where(exact)
        .withColumn("pvalue", _exact_pvalue_udf()(F.col("n0"), F.col("n1"), F.col("statistic")))
        .withColumn("method", F.lit("exact"))
    )
    return asymptotic.unionByName(exact_rows).drop("__sigma").withColumn(
        "statistic", F.when(empty, F.lit(None).cast("double")).otherwise(F.col("statistic"))
    )
