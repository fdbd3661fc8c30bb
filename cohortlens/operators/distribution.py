"""Distribution summaries: histograms, kernel density curves and box-plot statistics.

These are the numbers behind distribution charts, computed over whole columns.
Bounds (min, max, spread) enter each plan as scalar subqueries evaluated once;
bins and density points are produced per row or per distinct value and summed
with a map-side partial aggregate, so only a few hundred partial rows per task
are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.numeric import nan_to_null
from cohortlens.operators.ranks import exact_quantiles
from cohortlens.operators.scalar import with_scalar_columns


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal-width bins between the column's min and max.

    Edge i = lo + i * ((hi - lo) / bins) with the last edge exactly hi; bins are
    closed on the left and the last also on the right; a constant column uses
    [v - 0.5, v + 0.5]. Empty bins are kept. No rows when every value is NULL.
    """
    x = nan_to_null(F.col(column).cast("double"))
    values = df.select(x.alias("__x")).where(F.col("__x").isNotNull())
    bounds = values.agg(F.min("__x").alias("lo"), F.max("__x").alias("hi"), F.count(F.lit(1)).alias("n"))
    b = bounds.select(F.struct("lo", "hi", "n")).scalar()
    lo_raw, hi_raw, n_values = b.getField("lo"), b.getField("hi"), b.getField("n")
    lo = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / F.lit(float(bins))

    def edge(i):
        return F.when(i >= F.lit(bins), hi).otherwise(lo + i.cast("double") * width)

    guess = F.floor((F.col("__x") - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    down = F.when(F.col("__x") < edge(F.col("__g")), F.col("__g") - 1).otherwise(F.col("__g"))
    up = F.when(
        (F.col("__x") >= edge(F.col("__d") + 1)) & (F.col("__d") != bins - 1), F.col("__d") + 1
    ).otherwise(F.col("__d"))
    counts = (
        values.withColumn("__g", guess)
        .withColumn("__d", down)
        .withColumn("bin", up.cast("bigint"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = df.sparkSession
    all_bins = spark.range(bins).select(F.col("id").alias("bin")).where(n_values > 0)
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            "bin",
            edge(F.col("bin")).alias("lower"),
            edge(F.col("bin") + 1).alias("upper"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
        .orderBy("bin")
    )


def kde_curve(df: DataFrame, column: str, points: int = 200, scale_bins: int = 20) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on ``points`` evenly spaced points.

    h = sample std * n^(-1/5); the curve runs from min to max inclusive;
    ``scaled`` = density * n * (max - min) / ``scale_bins``, the overlay height
    on a histogram with that many bins. Work is ``points`` terms per distinct
    value, summed before the shuffle. No rows when n < 2 or the variance is 0.
    """
    x = nan_to_null(F.col(column).cast("double"))
    values = df.select(x.alias("__x")).where(F.col("__x").isNotNull())
    stats = values.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("__x").alias("sd"),
        F.min("__x").alias("lo"), F.max("__x").alias("hi"),
    )
    st = stats.select(F.struct(F.col("n").cast("double").alias("n"), "sd", "lo", "hi")).scalar()
    n, sd, lo, hi = st.getField("n"), st.getField("sd"), st.getField("lo"), st.getField("hi")
    h = sd * F.pow(n, F.lit(-0.2))
    step = (hi - lo) / F.lit(float(points - 1))

    def grid(i):
        return F.when(i == F.lit(points - 1), hi).otherwise(lo + i.cast("double") * step)

    distinct = values.groupBy("__x").agg(F.count(F.lit(1)).alias("__t"))
    terms = distinct.select(
        "__x", "__t", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).select(
        "point",
        (F.col("__t") * F.exp(-F.pow(grid(F.col("point")) - F.col("__x"), 2) / (2.0 * h * h))).alias("__w"),
    )
    sums = terms.groupBy("point").agg(F.sum("__w").alias("__s"))
    density = F.col("__s") / (n * h * F.lit(math.sqrt(2.0 * math.pi)))
    return (
        sums.where((n >= 2) & (sd > 0))
        .select(
            F.col("point").cast("bigint").alias("point"),
            grid(F.col("point")).alias("x"),
            density.alias("density"),
            (density * n * (hi - lo) / F.lit(float(scale_bins))).alias("scaled"),
        )
        .orderBy("point")
    )


def box_stats(df: DataFrame, keys: Sequence[str], value: str, factor: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count per key.

    Whiskers are data values: the lowest value at or above the lower fence and
    the highest at or below the upper fence, never inside the box. Works on
    counts per distinct value, so a column with few distinct values is cheap.
    """
    keys = list(keys)
    whole = not keys
    if whole:
        df = df.withColumn("__all", F.lit(1))
        keys = ["__all"]
    x = nan_to_null(F.col(value).cast("double"))
    values = df.select(*keys, x.alias("__x")).where(F.col("__x").isNotNull())
    q = exact_quantiles(values, keys, "__x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fenced = q.select(
        *keys, "n", "q1", "median", "q3",
        (F.col("q1") - F.lit(factor) * (F.col("q3") - F.col("q1"))).alias("__lf"),
        (F.col("q3") + F.lit(factor) * (F.col("q3") - F.col("q1"))).alias("__uf"),
    )
    distinct = values.groupBy(*keys, "__x").agg(F.count(F.lit(1)).alias("__t"))
    if whole:
        joined = with_scalar_columns(distinct, fenced.drop(*keys))
    else:
        joined = distinct.join(fenced, keys, "inner")
    agg = joined.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("__x") >= F.col("__lf"), F.col("__x"))).alias("__wl"),
        F.max(F.when(F.col("__x") <= F.col("__uf"), F.col("__x"))).alias("__wh"),
        F.sum(F.when((F.col("__x") < F.col("__lf")) | (F.col("__x") > F.col("__uf")), F.col("__t")).otherwise(0)).alias("n_outliers"),
    )
    return agg.select(
        *([] if whole else keys),
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("__wl")).alias("whisker_low"),
        F.greatest(F.col("q3"), F.col("__wh")).alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def box_stats_by_levels(df: DataFrame, group: str, value: str, levels: Sequence[str]) -> DataFrame:
    """Box statistics for each listed group, in list order (``order`` = 1-based position)."""
    levels = list(levels)
    kept = df.where(F.col(group).isin(levels))
    stats = box_stats(kept, [group], value)
    order = df.sparkSession.createDataFrame([(lv, i + 1) for i, lv in enumerate(levels)], f"{group} string, order bigint")
    return (
        F.broadcast(order)
        .join(stats, group, "inner")
        .select(group, "order", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
        .orderBy("order")
    )
