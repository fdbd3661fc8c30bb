"""Lasting shifts in monthly series, found by repeated Pettitt tests.

Each series is a group of its own with one value per month, so a group is a few
hundred numbers at most and the work spreads over as many tasks as there are
series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NETWORK_METRICS = ("latency", "outages", "coverage", "complaints")
SIGNIFICANCE = 0.05
SPLITS = "zona_id string, metric string, change_month string, p_value double, median_before double, median_after double"


def pettitt(values: np.ndarray) -> tuple[int, float]:
    """Length of the part before the likeliest shift, and its p-value.

    The statistic after t values, the sum of signs over pairs on both sides,
    equals a running sum over the values' mean ranks.
    """
    n = len(values)
    if n < 2:
        return 0, 1.0
    ranks = pd.Series(values).rank().to_numpy()
    u = np.abs(np.cumsum(n + 1 - 2 * ranks)[:-1])
    return int(u.argmax()) + 1, min(1.0, 2 * float(np.exp(-6 * u.max() ** 2 / (n**3 + n**2))))


def splits(values: np.ndarray, significance: float = SIGNIFICANCE) -> list[tuple[int, float]]:
    """Where a series shifts, as positions of the first value after, with p-values, in order."""
    found, parts = [], [(0, len(values))]
    while parts:
        start, end = parts.pop()
        before, p = pettitt(values[start:end])
        if p < significance:
            found.append((start + before, p))
            parts += [(start, start + before), (start + before, end)]
    return sorted(found)


def network_change_points(network_months: DataFrame, metrics=NETWORK_METRICS) -> DataFrame:
    """Per zone and metric, the months from which network quality was lastingly different.

    Missing months and values are skipped; the medians are those between
    neighbouring shifts. A series without a shift has no row.
    """
    series = network_months.select(
        "zona_id",
        "mes",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.round(F.col(m).cast("double"), 6).alias("value")) for m in metrics])).alias("m"),
    ).select("zona_id", "mes", "m.*").where(F.col("value").isNotNull())

    def shifts(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("mes")
        values, months = group["value"].to_numpy(), group["mes"].to_numpy()
        found = splits(values)
        edges = [0, *(at for at, _ in found), len(values)]
        medians = [float(np.median(values[a:b])) for a, b in zip(edges, edges[1:])]
        rows = [(group["zona_id"].iloc[0], group["metric"].iloc[0], months[at], p, medians[i], medians[i + 1]) for i, (at, p) in enumerate(found)]
        return pd.DataFrame(rows, columns=["zona_id", "metric", "change_month", "p_value", "median_before", "median_after"])

    return series.groupBy("zona_id", "metric").applyInPandas(shifts, SPLITS)
