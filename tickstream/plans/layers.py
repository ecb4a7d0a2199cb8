"""Batch jobs of the bronze, silver and gold layers.

Each job reads its input table (the topic archive for bronze), applies the
layer's transforms and writes its own table in the layout. Run in order,
they give the same tables as the streaming jobs do after all input is
processed. Each job replaces its table, so running them again on the same
input leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.aggregate import summarize
from tickstream.operators.quality import readmissible
from tickstream.operators.monitoring import resume_point
from tickstream.operators.ticks import bronze, silver, stamp_ingest
from tickstream.schema import BRONZE, BRONZE_RECORD, RECORD_KEY, SILVER
from tickstream.session import scratch_path
from tickstream.sources.tables import (
    LAYER_SCHEMAS,
    Layout,
    append_batch,
    batch_exists,
    path_exists,
    publish_batch,
    read_table,
    replace_batch,
    replace_snapshot,
)


def run_bronze(topic: DataFrame, layout: Layout, clock=None, epoch_unit: str = "auto") -> None:
    """Build the bronze table from all records of the topic archive."""
    replace_batch(bronze(topic, clock, epoch_unit), layout.table("bronze"), layout.fmt, layout.partition_by)


def run_silver(spark: SparkSession, layout: Layout, finite_only: bool = False) -> None:
    """Build the silver table from valid, de-duplicated bronze ticks.

    The batch form has no lateness cut-off: out-of-order ticks all stay.
    """
    rows = read_table(spark, layout.table("bronze"), layout.fmt, BRONZE)
    replace_batch(silver(rows, finite_only), layout.table("silver"), layout.fmt, layout.partition_by)


def run_gold(spark: SparkSession, layout: Layout, duration: str = "1 minute") -> None:
    """Replace the gold table with the window summary of silver."""
    rows = read_table(spark, layout.table("silver"), layout.fmt, SILVER)
    replace_snapshot(summarize(rows, duration), layout.table("gold"), layout.fmt)


def run_layers(topic: DataFrame, layout: Layout, clock=None, duration: str = "1 minute") -> None:
    """Bronze, silver and gold in order; each starts after its input exists."""
    spark = topic.sparkSession
    run_bronze(topic, layout, clock)
    run_silver(spark, layout)
    run_gold(spark, layout, duration)


def read_layer(spark: SparkSession, layout: Layout, layer: str) -> DataFrame:
    """Batch read of one layer table of ``layout`` with its schema."""
    return read_table(spark, layout.table(layer), layout.fmt, LAYER_SCHEMAS[layer])


def resume_bronze(topic: DataFrame, offsets_log: DataFrame, layout: Layout, clock=None) -> None:
    """Append to the bronze table the records a stopped bronze query had not
    committed: per partition, from the end offset of its last committed batch
    (the planned but uncommitted batch is re-run with its recorded offsets),
    from offset 0 for partitions the log does not know."""
    pending = resume_point(topic, offsets_log)
    append_batch(bronze(pending, clock), layout.table("bronze"), layout.fmt, layout.partition_by)


def readmit(spark: SparkSession, layout: Layout, clock=None) -> DataFrame:
    """Move readable records from ``dead_letters`` to the bronze table of the streaming job.

    Returns the records readmitted by this run, with the reason they were
    rejected for. Each run appends a batch of its own to bronze, numbered
    downwards from -1, before the dead letters shrink. A run that was stopped
    in between can be repeated: records that bronze holds aren't added again.
    """
    letters, bronze_path = layout.table("dead_letters"), layout.table("bronze")
    base = scratch_path(spark, "readmitted")
    rejected = read_table(spark, letters, layout.fmt)
    readmissible(rejected).write.parquet(f"{base}/new")
    new = spark.read.parquet(f"{base}/new")
    rejected.join(new, RECORD_KEY, "left_anti").write.parquet(f"{base}/rest")

    rows, last = new.drop("reason"), 0
    while batch_exists(spark, bronze_path, last - 1):
        last -= 1
    if last or (layout.fmt == "delta" and path_exists(spark, bronze_path)):
        readmitted = read_table(spark, bronze_path, layout.fmt, BRONZE_RECORD).where("batch_id < 0")
        rows = rows.join(readmitted, RECORD_KEY, "left_anti")
        last = min(last, readmitted.agg(F.min("batch_id")).first()[0] or 0)
    publish_batch(stamp_ingest(rows, clock), bronze_path, last - 1, layout.fmt, layout.partition_by, writer="readmission")
    replace_batch(spark.read.schema(rejected.schema).parquet(f"{base}/rest"), letters, layout.fmt)
    return new
