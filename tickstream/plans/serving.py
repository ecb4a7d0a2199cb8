"""Queries that serve the gold table: the snapshot, the dashboard's series
and latest-data table, the incremental merge and the sampled check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import serve, ticks
from tickstream.plans.feed import gold_direct
from tickstream.session import scratch_path
from tickstream.sources.catalog import GOLD_SNAPSHOT, table_path, topic_archive
from tickstream.sources.tables import read_gold


def gold_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored gold row; a missing table gives zero rows."""
    return read_gold(spark, table_path(folder, GOLD_SNAPSHOT))


def dashboard_gold_view(spark: SparkSession, folder: str) -> DataFrame:
    """Gold as a flat series, oldest window first."""
    return serve.timeline(serve.series(gold_snapshot(spark, folder)))


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute average price, oldest first."""
    return serve.timeline(serve.series(gold_snapshot(spark, folder), "avg_price"))


def volume_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute total volume, oldest first."""
    return serve.timeline(serve.series(gold_snapshot(spark, folder), "total_volume"))


def latest_windows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` newest gold windows, oldest of them first."""
    return serve.timeline(serve.series(gold_snapshot(spark, folder)), last=n)


def gold_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's gold into a working copy of the stored snapshot and
    return the whole merged table."""
    target = scratch_path(spark, "gold-table")
    serve.write_partitioned_gold(gold_snapshot(spark, folder), target)
    serve.merge_gold(gold_direct(spark, folder), target)
    return spark.read.parquet(target).select("window", "avg_price", "total_volume")


def gold_spot_check(spark: SparkSession, folder: str, fraction: float = 0.01, seed=None) -> DataFrame:
    """Sampled stored gold rows against a recomputation from the feed."""
    valid = ticks.valid_ticks(
        ticks.require_fields(ticks.decode_records(topic_archive(spark, folder), keep=[]))
    )
    return serve.spot_check(gold_snapshot(spark, folder), valid, fraction, seed)


# Expected-result SQL (DuckDB dialect) over the stored snapshot registered as the
# view gold_minutes; tests compare the queries above with it. Times are
# given as UTC wall-clock timestamps.

GOLD_SNAPSHOT_SQL = """
SELECT {'start': timezone('UTC', "window"."start"), 'end': timezone('UTC', "window"."end")}
         AS "window",
       avg_price, total_volume
FROM gold_minutes
"""

DASHBOARD_VIEW_SQL = """
SELECT timezone('UTC', "window"."start") AS "timestamp", avg_price, total_volume
FROM gold_minutes
ORDER BY 1
"""

PRICE_SERIES_SQL = """
SELECT timezone('UTC', "window"."start") AS "timestamp", avg_price
FROM gold_minutes
ORDER BY 1
"""

VOLUME_SERIES_SQL = """
SELECT timezone('UTC', "window"."start") AS "timestamp", total_volume
FROM gold_minutes
ORDER BY 1
"""

# The ten newest rows, oldest first. Rows tied at the cut-off may be taken in
# any combination, so this states the result exactly when the tenth-newest
# window start is not repeated.
LATEST_WINDOWS_SQL = """
SELECT "timestamp", avg_price, total_volume
FROM (SELECT timezone('UTC', "window"."start") AS "timestamp", avg_price, total_volume
      FROM gold_minutes
      ORDER BY "window"."start" DESC
      LIMIT 10)
ORDER BY "timestamp"
"""
