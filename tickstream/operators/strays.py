"""Per-minute gold without stray prices, those far from the median of their hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import utc_floor

BANDS = 1000  # price bands for each factor of e


def hourly_medians(ticks: DataFrame) -> DataFrame:
    """The exact median price of every UTC hour, for finite prices above zero.

    Ticks are first counted in price bands of 0.1%. Only the bands that hold
    the middle ranks are put in order, so no task sorts or holds a whole hour.
    The median of an even number of ticks is the mean of the middle two.
    """
    priced = ticks.select(
        utc_floor("event_time", "hour").alias("hour"), "price", F.floor(F.log("price") * BANDS).alias("band")
    )
    below = Window.partitionBy("hour").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = priced.groupBy("hour", "band").agg(F.count("*").alias("ticks"))
    middle = bands.select(
        "hour",
        "band",
        "ticks",
        F.coalesce(F.sum("ticks").over(below), F.lit(0)).alias("before"),
        F.sum("ticks").over(Window.partitionBy("hour")).alias("total"),
    ).select("hour", "band", "ticks", "before", F.expr("(total + 1) div 2").alias("low"), F.expr("total div 2 + 1").alias("high"))
    middle = middle.where("(low > before AND low <= before + ticks) OR (high > before AND high <= before + ticks)")

    prices = priced.join(middle.drop("ticks"), ["hour", "band"])
    prices = prices.groupBy("hour", "band", "before", "low", "high", "price").agg(F.count("*").alias("ticks"))
    up_to = Window.partitionBy("hour", "band").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = prices.withColumn("last", F.col("before") + F.sum("ticks").over(up_to))

    def at(rank: str):
        return F.max(F.when((F.col(rank) <= F.col("last")) & (F.col(rank) > F.col("last") - F.col("ticks")), F.col("price")))

    found = ranked.groupBy("hour").agg(at("low").alias("lower"), at("high").alias("upper"))
    return found.select("hour", (F.col("lower") + (F.col("upper") - F.col("lower")) / 2).alias("median"))


def summarize_without_strays(ticks: DataFrame, max_deviation: float = 0.1) -> DataFrame:
    """Mean price and total volume per UTC minute of the ticks that aren't stray, and the number of strays.

    A tick is stray if its price differs from its hour's median by more than
    ``max_deviation`` times that median. A minute with only strays keeps its
    row, with null values. ``ticks`` are valid, finite and distinct; they are
    read three times, so they should be a stored table.
    """
    medians = hourly_medians(ticks)
    judged = ticks.withColumn("hour", utc_floor("event_time", "hour")).join(medians, "hour")
    stray = F.abs(F.col("price") - F.col("median")) > max_deviation * F.col("median")
    return judged.groupBy(utc_floor("event_time", "minute").alias("window_start")).agg(
        F.avg(F.when(~stray, F.col("price"))).alias("avg_price"),
        F.sum(F.when(~stray, F.col("volume"))).alias("total_volume"),
        F.count_if(stray).alias("strays"),
    )
