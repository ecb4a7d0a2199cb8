"""Random order over any amount of data: a two-pass external shuffle into shards.

The first pass scatters rows over buckets by seeded hashes, as many buckets as
keep each one small enough for memory. The second reads one bucket at a time,
puts its rows in random order (Fisher-Yates) and writes them. Read bucket
after bucket, a shard is then in random order as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstream.llm.text import broadcast_up_to
from tickstream.session import scratch_path

BUCKET_BYTES = 16 << 20
BROADCAST_BUCKETS = 500_000


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash of the key is the highest.

    One more shard takes over only the keys for which its own hash is the
    highest; all others stay where they are.
    """
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(i).alias("shard")) for i in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a file: its UTF-8 bytes and a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(
    df: DataFrame, shards: int, path: str | None = None, key: str = "doc_id", text: str = "text", seed: int = 0
) -> DataFrame:
    """Write ``df`` in random order into ``shards`` folders and return what was written.

    Adds ``shard`` and ``slot``, the row's place in its shard from 0 without
    gaps; within a file, rows stand in the order of their slots. ``path``
    defaults to a new folder in the shared scratch area. The same rows and
    seed give the same shards. Null keys share one shard, null texts count as
    empty, and repeated rows each have a slot. A table with a column named
    ``shard`` or ``slot`` is refused.
    """
    taken = {"shard", "slot", "_bucket", "_draw", "_first"} & set(df.columns)
    if taken:
        raise ValueError(f"columns {sorted(taken)} would be overwritten")
    spark = df.sparkSession
    size = text_size(F.col(text))
    placed = df.withColumn("shard", shard_of(F.col(key), shards, seed))
    largest = placed.groupBy("shard").agg(F.sum(size).alias("bytes")).agg(F.max("bytes")).first()[0] or 0
    buckets = max(1, -(-largest // BUCKET_BYTES))
    draw = F.xxhash64(F.col(key), F.col(text), F.lit(seed))
    placed = placed.withColumn("_draw", draw).withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))

    in_order = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "_bucket").agg(F.count("*").alias("rows"))
    first = counts.select("shard", "_bucket", F.coalesce(F.sum("rows").over(in_order), F.lit(0)).alias("_first"))
    if buckets * shards <= BROADCAST_BUCKETS:
        first = F.broadcast(first)

    columns = [*df.columns, "shard"]

    def shuffle(bucket: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorting by the hash first makes the result repeatable.
        order = np.argsort(bucket["_draw"].to_numpy(), kind="stable")
        own = [seed, bucket["shard"][0].as_py(), bucket["_bucket"][0].as_py()]
        np.random.default_rng(own).shuffle(order)
        slots = bucket["_first"][0].as_py() + np.arange(len(order))
        mixed = bucket.take(pa.array(order)).select(columns)
        return mixed.append_column("slot", pa.array(slots, pa.int64()))

    schema = df.withColumn("shard", F.lit(0)).withColumn("slot", F.lit(0).cast("long")).schema
    mixed = placed.join(first, ["shard", "_bucket"]).groupBy("shard", "_bucket").applyInArrow(shuffle, schema)
    path = path or scratch_path(spark, "shards")
    mixed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)
