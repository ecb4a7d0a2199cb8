"""Column helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.session import scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def fold_case(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    Texts all in ASCII take the faster way through ``lower``, which would also
    change letters beyond ASCII.
    """
    in_ascii = F.octet_length(text) == F.length(text)
    return F.when(in_ascii, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The runs between ASCII white space; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def word_hashes(text: Column) -> Column:
    """One 64-bit hash for each word of the case-folded text."""
    return F.transform(words(fold_case(text)), lambda w: F.xxhash64(w))


def fold_of(key: Column, folds: int) -> Column:
    """A stable fold number from 0, by the CRC-32 of the key's text; null keys go to fold 0."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")), F.lit(0)) % folds


def limit_batches(spark: SparkSession) -> None:
    """Send Python workers at most 1,000 rows at once.

    The usual 10,000 suit numbers. With whole texts or their hashes, a batch
    that size takes hundreds of megabytes on both sides.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if not 0 < now <= 1000:
        spark.conf.set(setting, "1000")


def free_memory() -> None:
    """Give memory that a Python worker no longer uses back to the system.

    Workers outlive their tasks, so what they keep is missing in later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared scratch area and read back.

    It cuts the lineage: a lost executor costs a read, not the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """``df`` hinted for broadcast if it holds at most ``rows`` rows, else as it is.

    The rows are counted, so ``df`` should be a stored table. Above the limit
    the join shuffles both sides, and adaptive execution splits partitions
    that are skewed.
    """
    return F.broadcast(df) if df.count() <= rows else df
