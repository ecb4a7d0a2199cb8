"""Daily refresh of the layers from new arrivals alone.

Each run takes in one UTC day of arrivals: it appends the new ticks to silver,
logs how every window they touch changes, and puts the new values into gold.
Cost follows the day's arrivals and the event dates they touch, not the age of
the tables; only gold, one small row a minute, is copied whole, so that readers
see it either before or after a run.

Every step leaves a table that the next one reads, and does nothing where its
part is already there. So a run that was stopped anywhere can be repeated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.functions.time import utc_date
from tickstream.operators.aggregate import summarize
from tickstream.operators.ticks import bronze, silver, valid_ticks
from tickstream.schema import BRONZE, GOLD, SILVER, TICK_KEY, WINDOW
from tickstream.session import scratch_path
from tickstream.sources.catalog import topic_archive
from tickstream.sources.tables import Layout, path_exists, publish_batch, read_table, replace_snapshot

BATCH = T.StructField("batch_id", T.LongType())
DAILY_BRONZE = T.StructType([*BRONZE.fields, BATCH])
DAILY_SILVER = T.StructType([*SILVER.fields, T.StructField("event_date", T.DateType()), BATCH])
CHANGES = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("previous_avg_price", T.DoubleType()),
        T.StructField("previous_total_volume", T.DoubleType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
        BATCH,
    ]
)


def _read(spark: SparkSession, layout: Layout, name: str, schema: T.StructType) -> DataFrame:
    """A table of ``layout``; no rows where it doesn't exist yet."""
    path = layout.table(name)
    return read_table(spark, path, layout.fmt, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _on_dates_of(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` on the event dates of ``others``, as a filter that skips all other folders of the table."""
    dates = [r.event_date for r in others.select("event_date").distinct().collect()]
    return rows.where(F.col("event_date").isin(dates))


def refresh_day(topic: DataFrame, layout: Layout, day: date, clock: datetime | None = None) -> None:
    """Take the records that arrived on ``day`` into the bronze, silver and gold tables of ``layout``.

    Days are taken in order; a day before the last one logged counts as
    finished, and running a finished day again changes no table. The table
    ``gold_changes`` gets one row for every window that a new tick falls into.
    """
    spark = topic.sparkSession
    batch = (day - date(1970, 1, 1)).days
    log_path = layout.table("gold_changes")
    newest = _read(spark, layout, "gold_changes", CHANGES).agg(F.max("batch_id")).first()[0]
    if newest is not None and newest > batch:
        return

    if newest != batch:
        start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
        arrived = topic.where((F.col("timestamp") >= start) & (F.col("timestamp") < start + timedelta(days=1)))
        publish_batch(bronze(arrived, clock), layout.table("bronze"), batch, layout.fmt)

        taken = _read(spark, layout, "bronze", DAILY_BRONZE).where(F.col("batch_id") == batch).drop("batch_id")
        taken = taken.withColumn("event_date", utc_date("event_time"))
        earlier = _read(spark, layout, "silver", DAILY_SILVER).where(F.col("batch_id") < batch)
        # Repeated ticks share a date, so the dates need no de-duplication.
        held = _on_dates_of(earlier, valid_ticks(taken)).select(TICK_KEY)
        unseen = silver(taken).join(held, TICK_KEY, "left_anti")
        publish_batch(unseen.select(DAILY_SILVER.fieldNames()[:-1]), layout.table("silver"), batch, layout.fmt, ("event_date",))

        stored = _read(spark, layout, "silver", DAILY_SILVER)
        added = stored.where(F.col("batch_id") == batch)
        touched = added.select(F.window("event_time", "1 minute").alias("window")).distinct()
        # Both sides hold whole windows, so the sums don't depend on how often a window was touched.
        fresh = summarize(_on_dates_of(stored, added)).join(touched, "window", "left_semi")
        before = _read(spark, layout, "gold", GOLD).select(
            "window", F.col("avg_price").alias("previous_avg_price"), F.col("total_volume").alias("previous_total_volume")
        )
        changes = fresh.join(before, "window", "left").select(CHANGES.fieldNames()[:-1])
        publish_batch(changes, log_path, batch, layout.fmt)

    changed = _read(spark, layout, "gold_changes", CHANGES).where(F.col("batch_id") == batch).select(GOLD.fieldNames())
    gold = _read(spark, layout, "gold", GOLD)
    missing = changed.subtract(gold) if newest == batch else changed
    if not missing.isEmpty():
        replace_snapshot(gold.join(changed, "window", "left_anti").unionByName(changed), layout.table("gold"), layout.fmt)


def refresh_all(topic: DataFrame, layout: Layout) -> DataFrame:
    """Refresh the layers for every day with arrivals, in order; return the log of changed windows."""
    spark = topic.sparkSession
    days = topic.select(utc_date("timestamp").alias("day")).distinct().orderBy("day").collect()
    for row in days:
        refresh_day(topic, layout, row.day)
    return _read(spark, layout, "gold_changes", CHANGES).select(
        F.date_from_unix_date(F.col("batch_id").cast("int")).alias("run_date"),
        F.col("window.start").alias("window_start"),
        "previous_avg_price",
        "previous_total_volume",
        "avg_price",
        "total_volume",
    )


def incremental_layer_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """How gold changed with each day's arrivals, from layers that are refreshed day by day."""
    return refresh_all(topic_archive(spark, folder), Layout(scratch_path(spark, "daily")))
