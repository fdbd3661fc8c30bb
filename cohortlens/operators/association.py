"""Associations: contingency tables, chi-square with Cramer's V, Pearson correlations.

The chi-square statistic needs every cell of the table, empty ones included.
Rather than materialising the grid, the empty cells' part is computed from the
margins: without the continuity correction their (0 - E)^2 / E terms sum to
``n - sum of E over observed cells``; with it (2 x 2 tables only) the four cells
are enumerated from the two row and two column totals. So only observed cells
are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.numeric import round_half_even
from cohortlens.functions.pvalues import chi2_upper_tail
from cohortlens.operators.cohort import long_levels
from cohortlens.operators.scalar import with_scalar_columns


def crosstab_cells(df: DataFrame, x: str, y: str) -> DataFrame:
    """Observed (x, y) cells with count ``n`` over rows where both are non-NULL."""
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(x, y)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def crosstab(df: DataFrame, x: str, y: str) -> DataFrame:
    """Every pair of an observed x level and an observed y level, with its count (0 if none).

    The y levels of a categorical column are few; they are gathered once with a
    scalar subquery and expanded per x level, then the observed counts are
    joined on. The output is the full grid by definition.
    """
    cells = crosstab_cells(df, x, y)
    y_levels = cells.agg(F.array_sort(F.collect_set(y))).scalar()
    grid = cells.select(x).distinct().select(x, F.explode(y_levels).alias(y))
    return (
        grid.join(cells, [x, y], "left")
        .select(x, y, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy(x, y)
    )


def row_share(table: DataFrame, x: str, y: str, digits: int = 3) -> DataFrame:
    """Each cell as a fraction of its row total, rounded half to even."""
    w = Window.partitionBy(x)
    return table.select(
        x, y, round_half_even(F.try_divide(F.col("n").cast("double"), F.sum("n").over(w)), digits).alias("share")
    ).orderBy(x, y)


def chi_square_from_cells(cells: DataFrame, keys: Sequence[str], x: str, y: str, n: str = "n") -> DataFrame:
    """Chi-square test and Cramer's V per key from observed cell counts.

    ``cells`` holds one row per observed (keys, x, y) with a positive count.
    Expected counts are row total * column total / n; dof = (r - 1)(k - 1); with
    dof = 1 Yates' correction uses d = max(|O - E| - 0.5, 0); dof = 0 gives
    chi2 = 0 and p = 1. Cramer's V = sqrt((chi2 / n) / max(min(r - 1, k - 1), 1)).

    With no keys the whole table is one test and the result is exactly one row
    (NULL statistics and n when there are no cells); per-test totals are then
    attached as scalar subqueries instead of joined on a key.
    """
    keys = list(keys)

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, keys, "inner") if keys else with_scalar_columns(left, right)
    rows = cells.groupBy(*keys, x).agg(F.sum(n).alias("__rt"))
    cols = cells.groupBy(*keys, y).agg(F.sum(n).alias("__ct"))
    row_stats = rows.groupBy(*keys).agg(
        F.sum("__rt").alias("__n"), F.count(F.lit(1)).alias("__r"),
        F.min("__rt").alias("__rmin"), F.max("__rt").alias("__rmax"),
    )
    col_stats = cols.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__k"), F.min("__ct").alias("__cmin"), F.max("__ct").alias("__cmax"),
    )
    stats = attach(row_stats, col_stats)
    total = F.col("__n").cast("double")
    dof = (F.col("__r") - 1) * (F.col("__k") - 1)
    yates = dof == 1

    def d(observed, expected):
        diff = F.abs(observed - expected)
        return F.when(yates, F.greatest(diff - F.lit(0.5), F.lit(0.0))).otherwise(diff)

    expected = F.col("__rt").cast("double") * F.col("__ct").cast("double") / total
    observed = attach(cells.join(rows, [*keys, x]).join(cols, [*keys, y]), stats).select(
        *keys,
        F.col(n).cast("double").alias("__o"),
        expected.alias("__e"),
        yates.alias("__yates"),
    )
    obs_sums = observed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__cells"),
        F.sum(
            F.when(F.col("__yates"), F.pow(F.greatest(F.abs(F.col("__o") - F.col("__e")) - 0.5, F.lit(0.0)), 2))
            .otherwise(F.pow(F.col("__o") - F.col("__e"), 2)) / F.col("__e")
        ).alias("__obs"),
        F.sum("__e").alias("__sum_e"),
        F.sum(
            F.when(F.col("__yates"), F.pow(F.greatest(F.col("__e") - 0.5, F.lit(0.0)), 2) / F.col("__e")).otherwise(F.lit(0.0))
        ).alias("__obs_zero"),
    )
    s = attach(obs_sums, stats)
    full = F.col("__cells") == F.col("__r") * F.col("__k")

    def yates_zero(r, c):
        e = r.cast("double") * c.cast("double") / total
        return F.pow(F.greatest(e - 0.5, F.lit(0.0)), 2) / e

    all_zero = (
        yates_zero(F.col("__rmin"), F.col("__cmin")) + yates_zero(F.col("__rmin"), F.col("__cmax"))
        + yates_zero(F.col("__rmax"), F.col("__cmin")) + yates_zero(F.col("__rmax"), F.col("__cmax"))
    )
    empty_part = (
        F.when(full, F.lit(0.0))
        .when(yates, F.greatest(all_zero - F.col("__obs_zero"), F.lit(0.0)))
        .otherwise(F.greatest(total - F.col("__sum_e"), F.lit(0.0)))
    )
    chi2 = F.when(dof == 0, F.lit(0.0)).otherwise(F.col("__obs") + empty_part)
    return s.select(
        *keys,
        chi2.alias("chi2"),
        dof.cast("bigint").alias("dof"),
        F.col("__n").cast("bigint").alias("n"),
        F.col("__r").cast("bigint").alias("n_rows_levels"),
        F.col("__k").cast("bigint").alias("n_col_levels"),
    ).select(
        *keys,
        "chi2",
        "dof",
        chi2_upper_tail(F.col("chi2"), F.col("dof")).alias("pvalue"),
        F.sqrt(
            (F.col("chi2") / F.col("n"))
            / F.greatest(F.least(F.col("n_rows_levels") - 1, F.col("n_col_levels") - 1), F.lit(1))
        ).alias("cramers_v"),
        "n",
    )


def chi_square_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """One-row chi-square test of two columns over rows where both are non-NULL.

    An empty input still gives a row: n = 0 with NULL statistic, p-value and V.
    """
    result = chi_square_from_cells(crosstab_cells(df, x, y), [], x, y)
    tested = F.coalesce(F.col("n"), F.lit(0)) > 0
    return result.select(
        *[F.when(tested, F.col(c)).alias(c) for c in ("chi2", "dof", "pvalue", "cramers_v")],
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def categorical_screening(df: DataFrame, columns: Sequence[str], target: str = "ever_churn") -> DataFrame:
    """Chi-square and Cramer's V of each column (as text levels) against the target, lowest p first.

    A column without usable rows has a row of NULLs.
    """
    long = long_levels(df, columns, extra=[target]).where(
        F.col("level").isNotNull() & F.col(target).isNotNull()
    )
    cells = long.groupBy("variable", "level", target).agg(F.count(F.lit(1)).alias("n"))
    result = chi_square_from_cells(cells, ["variable"], "level", target)
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "variable string")
    return listed.join(result, "variable", "left").select("variable", "chi2", "pvalue", "cramers_v").orderBy(
        F.asc_nulls_last("pvalue"), "variable"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns on pairwise-complete rows.

    One aggregate pass computes the co-moments of all pairs. r is NULL with
    fewer than two complete rows or a constant column; the diagonal is 1
    otherwise.
    """
    columns = list(columns)
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [
                F.regr_count(xb, xa).alias(f"c_{i}_{j}"),
                F.regr_sxx(xb, xa).alias(f"sxx_{i}_{j}"),
                F.regr_syy(xb, xa).alias(f"syy_{i}_{j}"),
                F.regr_sxy(xb, xa).alias(f"sxy_{i}_{j}"),
            ]
    moments = df.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = min(i, j), max(i, j)
            cnt, sxx, syy, sxy = (F.col(f"{m}_{lo}_{hi}") for m in ("c", "sxx", "syy", "sxy"))
            defined = (cnt >= 2) & (sxx > 0) & (syy > 0)
            r = F.lit(1.0) if i == j else F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0))
            entries.append(
                F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"), F.when(defined, r).alias("r"))
            )
    return moments.select(F.inline(F.array(*entries)))
