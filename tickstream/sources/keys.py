"""Which topic records a table already holds, found without reading the table.

The keys of every batch are stored by ranges of offsets. A batch looks only
into the ranges that its own records fall in, so the cost doesn't grow with
the age of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.schema import RECORD_KEY
from tickstream.sources.tables import path_exists, replace_partitions

OFFSETS_PER_RANGE = 1_000_000
KEYS = "partition int, offset long, range long, batch_id long"


def _range(offsets: int):
    return F.floor(F.col("offset") / offsets).cast("long")


def without_held(rows: DataFrame, records: DataFrame, path: str, batch_id: int, offsets: int = OFFSETS_PER_RANGE) -> DataFrame:
    """``rows`` of ``records`` whose keys no earlier batch has stored under ``path``.

    ``records`` tells the ranges: its offsets are cheap to read where ``rows``
    would have to be decoded.
    """
    spark = rows.sparkSession
    touched = [f"{path}/range={r[0]}" for r in records.select(_range(offsets)).distinct().collect()]
    known = [folder for folder in touched if path_exists(spark, folder)]
    if not known:
        return rows
    held = spark.read.schema(KEYS).option("basePath", path).parquet(*known).where(F.col("batch_id") < batch_id)
    return rows.join(held.select(*RECORD_KEY), RECORD_KEY, "left_anti")


def store_keys(rows: DataFrame, path: str, batch_id: int, offsets: int = OFFSETS_PER_RANGE) -> None:
    """Store the keys of a batch; doing it again leaves the same keys."""
    keys = rows.select(*RECORD_KEY, _range(offsets).alias("range"), F.lit(batch_id).cast("long").alias("batch_id"))
    replace_partitions(keys, path, ["range", "batch_id"])
