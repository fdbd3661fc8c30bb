"""Profiles of a table: numeric summaries, value counts, frequency tables, group summaries.

Multi-column operators read the table once: numeric moments come from one wide
aggregate, and per-value work stacks the columns into (variable, value) pairs
and runs one grouped aggregate with a map-side partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import nan_to_null, percent, round_half_even
from cohortlens.operators.ranks import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def with_share(counts: DataFrame, n_column: str, share_column: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``100 * n / total`` where total sums ``n_column`` within ``by``.

    Meant for aggregated tables (one row per level), so the window is small.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.withColumn(share_column, percent(F.col(n_column), F.sum(n_column).over(w)))


def stack_values(
    df: DataFrame, columns: Sequence[str], value_type: str = "double", extra: Sequence[str] = (), nan_safe: bool = False
) -> DataFrame:
    """Stack columns into (``variable``, ``value``) rows, one scan for all columns.

    Doubles have NaN turned into NULL unless ``nan_safe`` says that was done already.
    """
    def cast(c: str):
        col = F.col(c).cast(value_type)
        return nan_to_null(col) if value_type == "double" and not nan_safe else col

    stacked = df.select(
        *extra,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("variable"), cast(c).alias("value")) for c in columns])
        ).alias("__v"),
    )
    return stacked.select(*extra, "__v.variable", "__v.value")


def _variable_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "variable string, __pos int")


def describe_numeric(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Moments come from one wide aggregate over the table; quartiles are exact
    (rank based) unless ``approx_accuracy`` is given, in which case
    ``percentile_approx`` with that accuracy is used. A column without values
    has count 0 and NULL elsewhere.
    """
    columns = list(columns)
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    moments = values.agg(
        *[
            F.struct(
                F.lit(c).alias("variable"),
                F.count(c).alias("count"),
                F.avg(c).alias("mean"),
                F.stddev_samp(c).alias("std"),
                F.min(c).alias("min"),
                F.max(c).alias("max"),
            ).alias(f"__m{i}")
            for i, c in enumerate(columns)
        ]
    ).select(F.inline(F.array(*[F.col(f"__m{i}") for i in range(len(columns))])))
    long = stack_values(values, columns, "double", nan_safe=True).where(F.col("value").isNotNull())
    if approx_accuracy is None:
        quartiles = exact_quantiles(long, ["variable"], "value", QUARTILES, cut_keys=["variable"]).drop("n")
    else:
        quartiles = long.groupBy("variable").agg(
            F.percentile_approx("value", list(QUARTILES.values()), approx_accuracy).alias("__q")
        ).select("variable", *[F.col("__q")[i].alias(name) for i, name in enumerate(QUARTILES)])
    return (
        moments.join(quartiles, "variable", "left")
        .join(F.broadcast(_variable_order(df, columns)), "variable", "inner")
        .orderBy("__pos")
        .select(
            "variable",
            F.col("count").cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-NULL count, distinct values, most frequent value (ties: smallest) and its count per text column."""
    columns = list(columns)
    counts = (
        stack_values(df, columns, "string")
        .where(F.col("value").isNotNull())
        .groupBy("variable", "value")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_variable = counts.groupBy("variable").agg(
        F.sum("__n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct(-F.col("__n"), F.col("value"))).alias("top"),
        F.max("__n").alias("freq"),
    )
    return (
        F.broadcast(_variable_order(df, columns))
        .join(per_variable, "variable", "left")
        .orderBy("__pos")
        .select(
            "variable",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            "top",
            F.col("freq").cast("bigint").alias("freq"),
        )
    )


def describe_all(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Numeric summary for numeric columns and distinct/top/freq for text, one row per column."""
    num = describe_numeric(df, numeric)
    txt = describe_text(df, text)
    order = {c: i for i, c in enumerate(df.columns)}
    combined = num.unionByName(txt, allowMissingColumns=True)
    pos = df.sparkSession.createDataFrame(
        [(c, order.get(c, len(order))) for c in [*numeric, *text]], "variable string, __pos int"
    )
    return (
        combined.join(F.broadcast(pos), "variable")
        .orderBy("__pos")
        .select(
            "variable", "count", "unique", "top", "freq", "mean", "std", "min", "q25", "q50", "q75", "max"
        )
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per non-NULL value of each column, most frequent first, ties by value."""
    return (
        stack_values(df, columns, "string")
        .where(F.col("value").isNotNull())
        .groupBy("variable", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("variable", F.desc("n"), "value")
    )


def frequency_table(df: DataFrame, columns: Sequence[str], digits: int = 2) -> DataFrame:
    """Rows and percentage per level of each column, NULL included as its own level."""
    counts = stack_values(df, columns, "string").groupBy("variable", "value").agg(F.count(F.lit(1)).alias("n"))
    shared = with_share(counts, "n", "pct", by=["variable"])
    return shared.withColumn("pct", round_half_even("pct", digits)).orderBy(
        "variable", F.desc("n"), F.asc_nulls_last("value")
    )


def counts_by_value(df: DataFrame, column: str) -> DataFrame:
    """Rows per distinct non-NULL value, in value order."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(column)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of a column, NULL last."""
    return df.select(column).distinct().orderBy(F.asc_nulls_last(column))


def group_summary(df: DataFrame, group: str, value: str) -> DataFrame:
    """Count, exact median and mean of ``value`` per group, lowest median first.

    Covers every group, including ones a test leaves out.
    """
    kept = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    moments = kept.groupBy(group).agg(F.count(F.lit(1)).alias("count"), F.avg(value).alias("mean"))
    medians = exact_quantiles(kept, [group], value, {"median": 0.5}).drop("n")
    return (
        moments.join(medians, group, "left")
        .select(group, "count", "median", "mean")
        .orderBy(F.asc_nulls_last("median"), group)
    )


def group_medians(df: DataFrame, group: str, columns: Sequence[str], digits: int | None = 2, approx_accuracy: int | None = None) -> DataFrame:
    """Median of several columns per group, each over its own non-NULL values; ordered by group."""
    columns = list(columns)
    kept = df.where(F.col(group).isNotNull())
    groups = kept.select(group).distinct()
    long = stack_values(kept, columns, extra=[group]).where(F.col("value").isNotNull())
    if approx_accuracy is None:
        medians = exact_quantiles(long, [group, "variable"], "value", {"median": 0.5}, cut_keys=["variable"])
    else:
        medians = long.groupBy(group, "variable").agg(
            F.percentile_approx("value", 0.5, approx_accuracy).alias("median")
        )
    wide = medians.groupBy(group).pivot("variable", columns).agg(F.first("median"))
    out = groups.join(wide, group, "left")
    rounded = [
        (round_half_even(F.col(c), digits) if digits is not None else F.col(c)).cast("double").alias(c)
        for c in columns
    ]
    return out.select(group, *rounded).orderBy(group)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` rows ordered by every column, NULLs last; a top-k, not a full sort."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in df.columns]).limit(n)
