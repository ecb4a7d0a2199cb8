"""Queries over the landed tick feed: the layer transforms one by one, the
layer jobs, and the gold aggregate's variants.

Every function takes a session and the folder holding the input tables and
returns a DataFrame. Functions that run a layer job write its tables to a
fresh folder under the session's checkpoint folder and return the table
they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.json import decode_ticks, encode_ticks
from tickstream.operators import ticks
from tickstream.operators.aggregate import flatten, summarize
from tickstream.operators.strays import summarize_without_strays
from tickstream.plans.layers import read_layer, run_bronze, run_layers, run_silver
from tickstream.plans.streams import bronze_ingest_stream
from tickstream.schema import RECORD_KEY
from tickstream.session import scratch_path
from tickstream.sources.catalog import topic_archive
from tickstream.sources.tables import Layout

# Processing time the future-tick guard is checked against: the end of the
# feed's week.
GUARD_CLOCK = datetime(2024, 3, 11, tzinfo=timezone.utc)


def fresh_layout(spark: SparkSession, name: str) -> Layout:
    return Layout(scratch_path(spark, name))


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Key and payload of every topic record, without landed copies."""
    return ticks.distinct_records(topic_archive(spark, folder).select(*RECORD_KEY, "value"))


def _records(spark, folder, epoch_unit="auto") -> DataFrame:
    """Decoded, timed topic records, one row per (partition, offset)."""
    return ticks.decode_records(_payloads(spark, folder), epoch_unit)


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Wire fields of every topic record; nulls for malformed payloads."""
    return decode_ticks(_payloads(spark, folder), keep=RECORD_KEY)


def event_time_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Event time of every record, epoch unit chosen by magnitude."""
    return _records(spark, folder).select(*RECORD_KEY, "timestamp", "event_time")


def event_time_forced_unit(spark: SparkSession, folder: str, epoch_unit: str = "ms") -> DataFrame:
    """Event time of every record with the epoch unit forced."""
    return _records(spark, folder, epoch_unit).select(*RECORD_KEY, "timestamp", "event_time")


def ingest_stamp(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Processing-time stamp of every record (or the supplied clock)."""
    keys = topic_archive(spark, folder).select(*RECORD_KEY).dropDuplicates(RECORD_KEY)
    return ticks.stamp_ingest(keys, clock)


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose price, volume and event time are all present."""
    return ticks.require_fields(_records(spark, folder))


def valid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records with a positive price and non-negative volume."""
    return ticks.valid_ticks(required_fields(spark, folder))


def valid_ticks_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose price and volume are also finite."""
    return ticks.valid_ticks(required_fields(spark, folder), finite_only=True)


def future_tick_guard(spark, folder, clock=GUARD_CLOCK, max_ahead="1 hour") -> DataFrame:
    """Valid records not dated more than ``max_ahead`` past ``clock``."""
    return ticks.future_guard(valid_ticks(spark, folder), clock, max_ahead)


def dedupe_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct tick key among valid records.

    Landed copies carry the same tick, so the record de-duplication is left
    to the tick-key one: a single shuffle.
    """
    rows = ticks.valid_ticks(ticks.require_fields(ticks.decode_records(topic_archive(spark, folder), keep=[])))
    return ticks.dedupe(rows.select("timestamp", "price", "volume", "event_time"))


def json_encode_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records serialised back to JSON payloads."""
    return encode_ticks(required_fields(spark, folder), keep=RECORD_KEY)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bronze job over the feed and return the bronze table.

    The job runs as a bounded streaming query over the archive, so it keeps
    a checkpoint: run again on the same layout it appends only records it
    has not seen, and an interrupted run resumes without loss or repeats.
    """
    return bronze_ingest_stream(spark, folder)


def silver_transform(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Run bronze then silver over the feed; return the silver table."""
    layout = fresh_layout(spark, "silver")
    run_bronze(topic_archive(spark, folder), layout, clock)
    run_silver(spark, layout)
    return read_layer(spark, layout, "silver")


def gold_aggregate(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Run bronze, silver and gold over the feed; return the gold table."""
    layout = fresh_layout(spark, "gold")
    run_layers(topic_archive(spark, folder), layout, clock)
    return read_layer(spark, layout, "gold")


def tick_feed_to_gold(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """The pipeline's entry point: all three layers in order, then gold with
    flat window bounds."""
    return flatten(gold_aggregate(spark, folder, clock))


def gold_direct(spark: SparkSession, folder: str, duration: str = "1 minute", finite_only=False):
    """Gold computed in one plan from the feed, without writing layers."""
    rows = ticks.silver_from_topic(topic_archive(spark, folder), finite_only=finite_only)
    return summarize(rows, duration)


def gold_aggregate_finite(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute gold over finite valid ticks only."""
    return gold_direct(spark, folder, finite_only=True)


def gold_without_strays(spark: SparkSession, folder: str, max_deviation: float = 0.1) -> DataFrame:
    """Per-minute gold without ticks far from their hour's median price."""
    rows = ticks.silver_from_topic(topic_archive(spark, folder), finite_only=True)
    path = scratch_path(spark, "finite-ticks")
    rows.select("price", "volume", "event_time").write.parquet(path)
    return summarize_without_strays(spark.read.parquet(path), max_deviation)


def window_summary_hourly(spark: SparkSession, folder: str, duration: str = "1 hour") -> DataFrame:
    """Silver summarised per one-hour window, with flat bounds."""
    return flatten(gold_direct(spark, folder, duration))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts and volume of every layer, in one row.

    The layers are built by the layer jobs and counted from their tables.
    The single-row aggregates are stacked and folded into one row, rather
    than joined.
    """
    layout = fresh_layout(spark, "reconcile")
    topic = topic_archive(spark, folder)
    run_layers(topic, layout)
    parts = [
        topic.select(*RECORD_KEY).dropDuplicates(RECORD_KEY).agg(
            F.count(F.lit(1)).alias("records")
        ),
        read_layer(spark, layout, "bronze").agg(F.count(F.lit(1)).alias("bronze_rows")),
        read_layer(spark, layout, "silver").agg(
            F.count(F.lit(1)).alias("silver_rows"), F.sum("volume").alias("silver_volume")
        ),
        read_layer(spark, layout, "gold").agg(
            F.count(F.lit(1)).alias("gold_windows"), F.sum("total_volume").alias("gold_volume")
        ),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True)
    for p in parts[2:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(
        F.max("records").cast("long").alias("records"),
        F.max("bronze_rows").cast("long").alias("bronze_rows"),
        F.max("silver_rows").cast("long").alias("silver_rows"),
        F.max("gold_windows").cast("long").alias("gold_windows"),
        F.first("silver_volume", ignorenulls=True).alias("silver_volume"),
        F.first("gold_volume", ignorenulls=True).alias("gold_volume"),
    )
