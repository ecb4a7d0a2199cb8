"""Queries that watch the feed and the bronze query: lag, throughput,
delays, micro-batch progress, re-sends, late arrivals, drop counts, the
dead-letter table, gaps in gold, and resuming a stopped bronze query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.time import utc_floor
from tickstream.operators import monitoring, quality, ticks
from tickstream.operators.aggregate import flatten
from tickstream.plans.feed import gold_direct
from tickstream.plans.layers import read_layer, readmit, run_gold, run_silver
from tickstream.plans.streams import archive_stream
from tickstream.schema import BRONZE_RECORD, TICK_KEY
from tickstream.session import scratch_path
from tickstream.sources.catalog import OFFSETS_LOG, load, topic_archive
from tickstream.sources.tables import Layout, append_batch, read_table, replace_batch
from tickstream.streaming import jobs


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far the bronze query's committed offsets trail each partition's log end."""
    return monitoring.consumer_lag(topic_archive(spark, folder), load(spark, folder, OFFSETS_LOG))


def commit_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting time of the records of every committed micro-batch, and the lag left behind it."""
    return monitoring.commit_lag(topic_archive(spark, folder), load(spark, folder, OFFSETS_LOG))


def ingest_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records and payload bytes per partition and arrival minute."""
    return monitoring.throughput(topic_archive(spark, folder))


def _timed_records(spark, folder) -> DataFrame:
    """Complete records with their arrival time, one row per record."""
    return ticks.require_fields(quality.decode_ticks_with_arrival(topic_archive(spark, folder)))


def arrival_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and tail delay from event time to broker arrival, per arrival hour."""
    return monitoring.arrival_delays(_timed_records(spark, folder))


def batch_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per micro-batch of the bronze query's offsets log."""
    return monitoring.batch_progress(load(spark, folder, OFFSETS_LOG))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads delivered in two or more records, with copies and arrival spread."""
    return monitoring.repeated_payloads(topic_archive(spark, folder))


def bronze_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the records a stopped bronze query has not committed."""
    # Decoded first, so that payloads stay out of the join.
    decoded = ticks.require_fields(ticks.decode_records(topic_archive(spark, folder)))
    rows = ticks.distinct_records(monitoring.resume_point(decoded, load(spark, folder, OFFSETS_LOG)))
    path = Layout(scratch_path(spark, "resumed")).table("bronze")
    append_batch(rows, path)
    return read_table(spark, path)


def late_arrival_audit(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Valid records arriving more than ``lateness`` behind the high-water mark."""
    valid = ticks.valid_ticks(_timed_records(spark, folder))
    return monitoring.late_arrivals(valid, lateness)


def silver_stream_late_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks that the streaming silver job drops as late, with their micro-batch and its limit."""
    return monitoring.stream_late_drops(_timed_records(spark, folder))


def window_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: records, incomplete, invalid, duplicates and kept."""
    return quality.quality_by_arrival_minute(topic_archive(spark, folder))


def bronze_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the bronze and silver rules reject, with its raw payload
    and first reason, written to a dead-letter table and read back."""
    path = Layout(scratch_path(spark, "quarantine")).table("dead_letters")
    replace_batch(quality.quarantine(topic_archive(spark, folder)), path)
    return read_table(spark, path)


def deadletter_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the feed's rejected records, then readmit those that lenient rules can read."""
    layout = Layout(scratch_path(spark, "reprocess"))
    replace_batch(quality.quarantine(topic_archive(spark, folder)), layout.table("dead_letters"))
    return readmit(spark, layout)


def deadletter_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Gold over valid and readmitted ticks, with the number of ticks each minute gained.

    Readmitted ticks join the bronze table of the streaming job as a batch
    below zero, and silver and gold are rebuilt from it. A tick that also came
    in a valid record gains nothing.
    """
    layout = Layout(scratch_path(spark, "repaired"))
    jobs.run_to_end(jobs.start_bronze(archive_stream(spark, folder), layout, jobs.AVAILABLE_NOW))
    replace_batch(quality.quarantine(topic_archive(spark, folder)), layout.table("dead_letters"))
    readmit(spark, layout)
    run_silver(spark, layout)
    run_gold(spark, layout)
    bronze = ticks.valid_ticks(read_table(spark, layout.table("bronze"), layout.fmt, BRONZE_RECORD))
    gained = (
        bronze.groupBy(*TICK_KEY)
        .agg(F.max("batch_id").alias("last_batch"))
        .where("last_batch < 0")
        .groupBy(utc_floor("event_time", "minute").alias("window_start"))
        .agg(F.count("*").alias("readmitted"))
    )
    gold = flatten(read_layer(spark, layout, "gold")).drop("window_end")
    return gold.join(gained, "window_start", "left").fillna(0, ["readmitted"])


def gold_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of minutes with no gold window between consecutive windows."""
    return monitoring.gold_gaps(gold_direct(spark, folder))



# Expected-result SQL (DuckDB dialect) over the input tables registered as views
# under their names; tests compare the queries above with it. Times are
# given as UTC wall-clock timestamps.

CONSUMER_LAG_SQL = """
SELECT t."partition",
       t.log_end_offset,
       coalesce(p.committed_offset, 0) AS committed_offset,
       t.log_end_offset - coalesce(p.committed_offset, 0) AS lag,
       timezone('UTC', p.last_commit_at) AS last_commit_at
FROM (SELECT "partition", max("offset") + 1 AS log_end_offset
      FROM tick_messages GROUP BY "partition") t
LEFT JOIN (SELECT "partition",
                  max(CASE WHEN committed_at IS NOT NULL THEN end_offset END) AS committed_offset,
                  max(committed_at) AS last_commit_at
           FROM stream_progress GROUP BY "partition") p
  ON t."partition" = p."partition"
"""

BATCH_PROGRESS_SQL = """
SELECT batch_id,
       timezone('UTC', max(planned_at)) AS planned_at,
       CASE WHEN count(committed_at) = count(*) THEN timezone('UTC', max(committed_at)) END
         AS committed_at,
       sum(end_offset - start_offset) AS input_records,
       count(*) FILTER (WHERE end_offset > start_offset) AS partitions_with_data
FROM stream_progress
GROUP BY batch_id
"""

INGEST_THROUGHPUT_SQL = """
WITH recs AS (
  SELECT DISTINCT "partition", "offset",
         date_trunc('minute', timezone('UTC', "timestamp")) AS minute_start,
         coalesce(octet_length(value), 0) AS bytes
  FROM tick_messages)
SELECT "partition", minute_start, count(*) AS records, sum(bytes) AS payload_bytes
FROM recs
GROUP BY "partition", minute_start
"""

DUPLICATE_DELIVERY_SQL = """
WITH recs AS (
  SELECT DISTINCT "partition", "offset", value, "timestamp"
  FROM tick_messages
  WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT value,
       count(*) AS copies,
       count(DISTINCT "partition") AS partitions,
       timezone('UTC', min("timestamp")) AS first_arrival,
       timezone('UTC', max("timestamp")) AS last_arrival
FROM recs
GROUP BY value
HAVING count(*) >= 2
"""

COMMIT_LAG_SQL = """
WITH records AS (SELECT DISTINCT "partition", "offset", "timestamp" AS arrived FROM tick_messages),
batches AS (
  SELECT batch_id, max(committed_at) AS committed_at FROM stream_progress
  GROUP BY batch_id HAVING count(*) = count(committed_at)),
waits AS (
  SELECT batch_id, count(*) AS records, avg(epoch_us(committed_at) - epoch_us(arrived)) / 1e6 AS mean_wait,
         max(epoch_us(committed_at) - epoch_us(arrived)) / 1e6 AS max_wait
  FROM batches JOIN (SELECT batch_id, "partition", start_offset, end_offset FROM stream_progress) USING (batch_id)
  JOIN records USING ("partition")
  WHERE "offset" >= start_offset AND "offset" < end_offset
  GROUP BY batch_id),
log_ends AS (
  SELECT batch_id, "partition", max("offset") + 1 AS log_end
  FROM batches JOIN records ON arrived <= committed_at GROUP BY ALL),
committed AS (
  SELECT b.batch_id, "partition", max(end_offset) AS committed
  FROM batches b JOIN stream_progress p ON p.batch_id <= b.batch_id AND p.committed_at IS NOT NULL GROUP BY ALL),
lags AS (
  SELECT batch_id, sum(greatest(coalesce(log_end, 0) - coalesce(committed, 0), 0)) AS lag
  FROM batches CROSS JOIN (SELECT DISTINCT "partition" FROM records)
  LEFT JOIN log_ends USING (batch_id, "partition") LEFT JOIN committed USING (batch_id, "partition")
  GROUP BY batch_id)
SELECT batch_id, timezone('UTC', committed_at) AS committed_at, coalesce(records, 0) AS records, mean_wait, max_wait,
       coalesce(lag, 0) AS lag
FROM batches LEFT JOIN waits USING (batch_id) LEFT JOIN lags USING (batch_id)
"""
