"""Named input tables of a data folder: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.schema import TOPIC_RECORD

TOPIC_ARCHIVE = "tick_messages"
OFFSETS_LOG = "stream_progress"
HISTORY_LINES = "history_lines"
GOLD_SNAPSHOT = "gold_minutes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The landed topic records, read with the fixed record schema."""
    return spark.read.schema(TOPIC_RECORD).parquet(table_path(folder, TOPIC_ARCHIVE))
