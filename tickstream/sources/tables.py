"""Layer tables: where they live, how they are read and written.

A layout names a base path, a checkpoint base and a table format. Tables are
addressed by path. The format defaults to Parquet; ``"delta"`` works where
the Delta Lake package is on the classpath. Readers see appended batches and
replaced snapshots whole in both.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tickstream.functions.time import utc_date
from tickstream.schema import BRONZE, GOLD, SILVER

LAYER_SCHEMAS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}


@dataclass(frozen=True)
class Layout:
    """Paths, format and partitioning of one set of layer tables.

    ``partition_by`` names the columns that partition the append-only layers
    (bronze and silver). ``("event_date",)``, the UTC event date, lets a
    reader of some days prune the others and a rebuild replace single days;
    it costs a sort by day in every writing task and a file per task and
    day, so it pays off for large deployments with many days, not for small
    or short runs, and the default is none.
    """

    base: str
    checkpoint_base: str | None = None
    fmt: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def table(self, layer: str) -> str:
        return f"{self.base.rstrip('/')}/{layer}"

    def checkpoint(self, layer: str) -> str:
        folder = self.checkpoint_base or self.table("_checkpoints")
        return f"{folder.rstrip('/')}/{layer}"


def with_partition_columns(df: DataFrame, partition_by) -> DataFrame:
    """Add the derived partition columns a layout names (``event_date``: the
    UTC date of ``event_time``)."""
    if "event_date" in partition_by and "event_date" not in df.columns:
        df = df.withColumn("event_date", utc_date("event_time"))
    return df


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None):
    """Batch read of a layer table, in its newest version where it has several."""
    path = current_path(spark, path, fmt)
    reader = spark.read.format(fmt)
    if schema is not None and fmt != "delta":
        reader = reader.schema(schema)
    df = reader.load(path)
    # Partition columns come back from the folder names; the layer's own
    # columns are the schema's.
    return df.select(*schema.fieldNames()) if schema is not None else df


def stream_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options):
    """Streaming read of a layer table: its existing rows, then new appends.

    File sources need the schema up front; a Delta source takes it from the
    table's log.
    """
    reader = spark.readStream.format(fmt).options(**options)
    if fmt != "delta":
        reader = reader.schema(schema)
    return reader.load(path).select(*schema.fieldNames())


def append_batch(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Append a batch DataFrame to a table, partitioned by ``partition_by``."""
    writer = with_partition_columns(df, partition_by).write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_batch(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> None:
    """Replace a table's rows and schema with ``df``."""
    writer = with_partition_columns(df, partition_by).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    writer.save(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    files, pattern = _file_system(spark, f"{path.rstrip('/')}/version=*")
    return sorted(int(found.getPath().getName().split("=")[1]) for found in files.globStatus(pattern) or [])


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/version={version}"


def replace_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> str | None:
    """Replace a table that is always read whole; return the folder of the new version.

    A Parquet table gets a new folder for each version, shown by a rename when
    it is complete, and ``read_table`` takes the newest one. So a reader sees
    all of one version, also while the next is being written. Delta does this
    itself and has no such folder. Older versions stay.
    """
    if fmt == "delta":
        replace_batch(df, path, fmt)
        return None
    spark = df.sparkSession
    hidden = f"{path.rstrip('/')}/_unfinished/{uuid.uuid4().hex}"
    df.write.format(fmt).save(hidden)
    shown = version_path(path, max(_versions(spark, path), default=0) + 1)
    files, source = _file_system(spark, hidden)
    if not files.rename(source, _file_system(spark, shown)[1]):
        raise OSError(f"could not show {shown}")
    return shown


def current_path(spark: SparkSession, path: str, fmt: str = "parquet") -> str:
    """The folder to read a table from: its newest version, or the table's own where it has none."""
    versions = [] if fmt == "delta" else _versions(spark, path)
    return version_path(path, versions[-1]) if versions else path


def replace_partitions(df: DataFrame, path: str, columns: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` into a table partitioned by ``columns``, replacing the partitions it has rows for."""
    writer = with_partition_columns(df, columns).write.format(fmt).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(*columns).save(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as one of its paths."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, jvm_path = _file_system(spark, path)
    return files.exists(jvm_path)


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def batch_exists(spark: SparkSession, path: str, batch_id: int, fmt: str = "parquet") -> bool:
    """Whether a Parquet table already shows a batch; a Delta table sorts out repeated batches itself."""
    return fmt != "delta" and path_exists(spark, batch_path(path, batch_id))


def publish_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    fmt: str = "parquet",
    partition_by=(),
    writer: str = "stream",
    before_showing: Callable[[DataFrame], None] | None = None,
) -> None:
    """Append a numbered batch to a table so that readers see it whole and once.

    The batch is written to a hidden folder, which then takes its place in the
    table by a rename. If the batch is already there, nothing happens, so a
    writer that was stopped at any point can do its batch again without a
    stream over the table reading rows twice. A stopped writer leaves its
    hidden folder behind. An empty batch isn't shown.

    ``before_showing`` gets the written rows before readers do. In a Delta
    table, ``writer`` and the batch's number make the append happen once.
    Renames must be atomic, as on HDFS and local disks; in an object store
    without that, use Delta.
    """
    spark = df.sparkSession
    rows = with_partition_columns(df, partition_by)
    if fmt == "delta":
        numbered = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if before_showing:
            before_showing(numbered)
        once = {"txnAppId": f"{writer} {path}", "txnVersion": str(abs(batch_id))}
        numbered.write.format(fmt).mode("append").options(**once).partitionBy("batch_id", *partition_by).save(path)
        return
    if batch_exists(spark, path, batch_id):
        return
    hidden = f"{path.rstrip('/')}/_unfinished/{batch_id}-{uuid.uuid4().hex[:12]}"
    rows.write.format(fmt).partitionBy(*partition_by).save(hidden)
    written = spark.read.schema(rows.schema).format(fmt).load(hidden)
    if written.isEmpty():
        return
    if before_showing:
        before_showing(written)
    files, source = _file_system(spark, hidden)
    if not files.rename(source, _file_system(spark, batch_path(path, batch_id))[1]):
        raise OSError(f"could not show batch {batch_id} of {path}")


def append_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger=None,
                  partition_by=()):
    """Start a streaming query appending each micro-batch to a table,
    partitioned by ``partition_by``.

    ``trigger`` is a mapping for ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "10 seconds"}`` or ``{"availableNow": True}``.
    """
    writer = (
        with_partition_columns(df, partition_by)
        .writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def replace_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger=None):
    """Start a complete-mode streaming query that replaces the table with the
    full result after every micro-batch.

    The batch id is ignored: a replayed batch rewrites the same result. Of the
    versions written by this run, the last two stay, so that a reader can
    finish with the one before the newest.
    """
    written: list[str] = []

    def write_snapshot(batch: DataFrame, _batch_id: int) -> None:
        version = replace_snapshot(batch, path, fmt)
        if version:
            written.append(version)
        while len(written) > 2:
            files, old = _file_system(batch.sparkSession, written.pop(0))
            files.delete(old, True)

    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )


def read_gold(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current gold table for serving.

    A path that does not exist means "no data": zero rows with the gold
    schema. Any other read error is raised.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], GOLD)
    try:
        return spark.read.format(fmt).load(current_path(spark, path, fmt))
    except AnalysisException as err:
        # An existing folder with no data files yet (a first write in flight).
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], GOLD)
        raise
