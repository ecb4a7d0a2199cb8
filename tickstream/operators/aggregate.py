"""Event-time window summaries: the gold layer's aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, duration: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Plain mean price and summed volume per tumbling ``[start, end)`` window.

    Windows are aligned to the epoch in UTC and only non-empty windows get a
    row. Spark plans a partial aggregate before the shuffle, so a burst minute
    costs one partial row per input split, not one row per tick.
    """
    return df.groupBy(F.window(F.col(time_col), duration).alias("window")).agg(
        F.avg("price").alias("avg_price"), F.sum("volume").alias("total_volume")
    )


def flatten(gold: DataFrame) -> DataFrame:
    """Window bounds as flat ``window_start`` and ``window_end`` columns."""
    return gold.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "avg_price",
        "total_volume",
    )
