"""Bounded runs of the streaming jobs over a landed topic archive.

Each function starts the job with an ``availableNow`` trigger, waits until
all available input is processed, and returns the table it wrote. The same
jobs run continuously with the default 10-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators.ticks import decode_records, require_fields, valid_ticks
from tickstream.plans.layers import read_layer, run_bronze, run_silver
from tickstream.schema import BRONZE
from tickstream.session import scratch_path
from tickstream.sources.catalog import TOPIC_ARCHIVE, topic_archive
from tickstream.sources.tables import Layout, read_table
from tickstream.sources.topic import stream_archive
from tickstream.streaming import jobs


def archive_glob(folder: str) -> str:
    """File-stream path of the topic archive in ``folder`` (a file stream
    needs a folder or a glob, not a single file path); it matches nothing else."""
    return f"{folder.rstrip('/')}/{TOPIC_ARCHIVE}.parque[t]"


def archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The archive in ``folder`` as a file stream."""
    return stream_archive(spark, archive_glob(folder))


def bronze_ingest_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run the bronze stream over the archive to the end; return bronze."""
    layout = Layout(scratch_path(spark, "bronze-stream"))
    q = jobs.start_bronze(archive_stream(spark, folder), layout, jobs.AVAILABLE_NOW, **options)
    jobs.run_to_end(q)
    return read_layer(spark, layout, "bronze")


def gold_aggregate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver in batch, then run the gold stream over it to the end;
    return the gold snapshot."""
    layout = Layout(scratch_path(spark, "gold-stream"))
    run_bronze(topic_archive(spark, folder), layout)
    run_silver(spark, layout)
    jobs.run_to_end(jobs.start_gold(spark, layout, trigger=jobs.AVAILABLE_NOW))
    return read_layer(spark, layout, "gold")


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tick de-duplication stream over valid ticks to the end."""
    base = scratch_path(spark, "dedupe-stream")
    rows = valid_ticks(require_fields(decode_records(archive_stream(spark, folder), keep=[])))
    jobs.run_to_end(jobs.start_dedupe(rows, f"{base}/ticks", f"{base}/_checkpoints/ticks", trigger=jobs.AVAILABLE_NOW))
    return spark.read.parquet(f"{base}/ticks")


def copy_through_table(topic_stream: DataFrame, layout: Layout) -> DataFrame:
    """Append bronze in micro-batches, stream that table into a second
    table, and return the second table."""
    spark = topic_stream.sparkSession
    jobs.run_to_end(jobs.start_bronze(topic_stream, layout, jobs.AVAILABLE_NOW))
    copy = layout.table("bronze_copy")
    jobs.run_to_end(
        jobs.start_copy(spark, layout.table("bronze"), BRONZE, copy, layout.checkpoint("bronze_copy"),
                        trigger=jobs.AVAILABLE_NOW)
    )
    return read_table(spark, copy, layout.fmt, BRONZE)


def silver_transform_stream(spark: SparkSession, folder: str, lateness: str = "10 minutes") -> DataFrame:
    """Run bronze then silver as streams over the archive, as the live
    pipeline does; return the silver table.

    Unlike the batch silver, the stream drops ticks at or behind the
    event-time watermark (newest event time seen in earlier micro-batches
    less ``lateness``), so its rows are a subset of the batch silver's; how
    many it drops depends on how arrivals are cut into micro-batches.
    """
    layout = Layout(scratch_path(spark, "silver-stream"))
    jobs.run_to_end(jobs.start_bronze(archive_stream(spark, folder), layout, jobs.AVAILABLE_NOW))
    jobs.run_to_end(jobs.start_silver(spark, layout, lateness, trigger=jobs.AVAILABLE_NOW))
    return read_layer(spark, layout, "silver")


def run_live(
    topic_stream: DataFrame, layout: Layout, lateness: str = "10 minutes", landed_copies: bool = False
) -> DataFrame:
    """Bronze, silver and gold as chained streams, each to the end of its input; return the gold table.

    Silver takes bronze's batches one by one, so the ticks it drops as late are
    those that it drops when it runs beside the bronze job, batch for batch.
    These batches are many and small, so each shuffle has one task per core:
    every further one would cost a start and a state file in every batch.
    """
    spark = topic_stream.sparkSession
    with jobs.shuffle_partitions(spark, spark.sparkContext.defaultParallelism):
        bronze = jobs.start_bronze(topic_stream, layout, jobs.AVAILABLE_NOW, landed_copies=landed_copies, one_file=True)
    jobs.run_to_end(bronze)
    with jobs.shuffle_partitions(spark, spark.sparkContext.defaultParallelism):
        silver = jobs.start_silver(spark, layout, lateness, jobs.AVAILABLE_NOW, files_per_batch=1)
    jobs.run_to_end(silver)
    jobs.run_to_end(jobs.start_gold(spark, layout, trigger=jobs.AVAILABLE_NOW))
    return read_layer(spark, layout, "gold")
