"""One-minute bars: made from live ticks, and consolidated from exported history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import MICROS, utc_floor
from tickstream.operators.ticks import is_valid
from tickstream.schema import TICK_KEY

BAR_HEADER = ["Open time", "Open", "High", "Low", "Close", "Volume"]


def tick_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close and volume of every minute that holds a tick.

    ``ticks`` has the tick columns, ``arrived``, ``partition`` and ``offset``.
    Equal ticks count once, as the first of them to arrive. Among ticks of one
    event time, the first to arrive can open a bar and the last can close it.
    """
    distinct = ticks.groupBy(*TICK_KEY).agg(F.min(F.struct("arrived", "partition", "offset")).alias("arrival"))
    order = F.struct("event_time", "arrival")
    bars = distinct.groupBy(utc_floor("event_time", "minute").alias("minute_start")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("trades"),
    )
    return bars.select(
        F.unix_millis("minute_start").alias("open_time"), "open", "high", "low", "close", "volume", "trades"
    )


def export_bars(bars: DataFrame, path: str) -> None:
    """Write bars as CSV files with headers, in time order, as the history load reads them."""
    columns = ["open_time", "open", "high", "low", "close", "volume"]
    ordered = bars.select(*[F.col(c).alias(name) for c, name in zip(columns, BAR_HEADER)])
    ordered.orderBy("Open time").write.option("header", "true").csv(path)


def minute_archive(rows: DataFrame) -> DataFrame:
    """One bar for every minute of overlapping exports, taken from the newest export.

    ``rows`` are typed history rows with ``event_time``. ``copies`` counts a
    minute's rows and ``files`` their exports; ``conflicting`` tells whether
    they differ in price or volume. Rows without a time, with a price that is
    not above 0, or with a negative or non-finite number take no part.
    """
    usable = rows.where(F.col("event_time").isNotNull() & is_valid(finite_only=True))
    measures = F.struct("price", "volume")
    bounds = [f(c).alias(f"{name}_{c}") for c in ("price", "volume") for name, f in (("least", F.min), ("most", F.max))]
    per_file = usable.groupBy(utc_floor("event_time", "minute").alias("minute_start"), "file_id").agg(
        F.max("line_no").alias("line_no"), F.max_by(measures, "line_no").alias("bar"), F.count("*").alias("copies"), *bounds
    )
    return (
        per_file.groupBy("minute_start")
        .agg(
            F.max_by("bar", "file_id").alias("bar"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("files"),
            (
                (F.min("least_price") != F.max("most_price")) | (F.min("least_volume") != F.max("most_volume"))
            ).alias("conflicting"),
        )
        .select("minute_start", "bar.price", "bar.volume", "copies", "files", "conflicting")
    )


def trailing_statistics(bars: DataFrame) -> DataFrame:
    """Change against the minute before, and mean price and volatility over the trailing 24 hours.

    ``bars`` has one row for each minute, ``minute_start`` and ``price``. Every
    row goes to its own day and to the next, so a day's task holds all that
    its trailing days need, 2,880 rows at most, however long the history is.
    """
    minute = F.floor(F.unix_micros("minute_start") / MICROS["minute"])
    rows = bars.select("minute_start", "price", minute.alias("minute"))
    before = rows.select((F.col("minute") + 1).alias("minute"), F.col("price").alias("before"))
    changes = rows.join(before, "minute", "left").withColumn("change", F.col("price") / F.col("before") - 1)
    own_day = F.floor(F.col("minute") / 1440)
    trailing = Window.partitionBy("day").orderBy("minute").rangeBetween(-1439, 0)
    return (
        changes.withColumn("day", F.explode(F.array(own_day, own_day + 1)))
        .withColumn("moving_average", F.avg("price").over(trailing))
        .withColumn("volatility", F.stddev_samp("change").over(trailing))
        .where(F.col("day") == own_day)
        .select("minute_start", "price", "change", "moving_average", "volatility")
    )
