"""Exact search for the largest inner products.

Vectors are sorted by length, longest first, and cut into blocks. The longest
block gives every query a first k-th best score to beat. For the other blocks,
the product of the lengths bounds the score, so the rest of a block is skipped
from the first vector that is too short. What is left is rotated so that the
first few coordinates carry most of the length (singular vectors of a sample):
a partial sum over these, plus the product of the remaining lengths, is a
bound close to the score. Only pairs above it are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstream.llm.text import stored

BLOCK = 2048  # vectors in a block of candidates, at most
QUERIES = 1024  # queries in a block, about
HEAD = 16  # rotated coordinates in the partial sum
SAMPLE = 4096  # vectors that the rotation is fitted on; any rotation gives exact results
PAIRS = 1 << 16  # pairs multiplied out at once

PACKED = "ids array<long>, vectors array<double>"


def is_finite(vector: Column) -> Column:
    """Whether an array has neither null nor non-finite components; null for a null array."""
    return F.forall(vector.cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _matrix(flat: pa.ListScalar, rows: int) -> np.ndarray:
    return flat.values.to_numpy().reshape(rows, -1)


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal matrix whose first columns carry most of the sampled vectors' length."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()
    if sample.empty:
        return np.eye(width)
    return np.linalg.svd(np.vstack(sample["vector"].to_list()), full_matrices=True)[2].T


class _Side:
    """A block of vectors, rotated, with the lengths of their heads and tails."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        turned = vectors @ rotation
        self.head = turned[:, :HEAD]
        self.tail = np.linalg.norm(turned[:, HEAD:], axis=1)
        self.length = np.linalg.norm(vectors, axis=1)


def _scores(queries: _Side, block: _Side, floors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(query position, vector position, score) of all pairs that reach the query's floor."""
    # Rounding of the rotated values must not rule out a pair.
    slack = 1e-9 * (1 + queries.length.max(initial=0) * block.length.max(initial=0))
    for at, floor in enumerate(floors):
        floor -= slack
        if queries.length[at] > 0:
            reach = np.searchsorted(-block.length, -floor / queries.length[at], side="right")
        else:
            reach = len(block.ids) if floor <= 0 else 0
        if not reach:
            continue
        bound = block.head[:reach] @ queries.head[at] + block.tail[:reach] * queries.tail[at]
        left = np.flatnonzero(bound >= floor)
        score = block.vectors[left] @ queries.vectors[at]
        good = (score >= floors[at]) & (block.ids[left] != queries.ids[at])
        yield at, left[good], score[good]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (an array of numbers).
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id. A query never finds its own id. Scores are exact for whole
    numbers with products and sums below 2**53. Rows with a null id, a null
    vector or a null or non-finite component take no part; shorter vectors
    are filled up with zeros. Of rows that repeat an id, the best score counts.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        good = df.where(F.col("id").isNotNull() & is_finite(F.col("vector")))
        return good.select(F.col("id").cast("long"), F.col("vector").cast("array<double>").alias("vector"))

    vectors, queries = usable(vectors), usable(queries)
    width = max(1, vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 0)

    def filled(df: DataFrame) -> DataFrame:
        rest = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))
        return df.withColumn("vector", F.concat("vector", rest))

    vectors, queries = filled(vectors), filled(queries)
    rotation = spark.sparkContext.broadcast(_rotation(vectors, width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                ids, rows = part.column("id"), part.column("vector").flatten()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.to_numpy()]), pa.array([rows.to_numpy()]), pa.array([part.column("squares")[0].as_py()])],
                    ["ids", "vectors", "longest"],
                )

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    by_length = vectors.withColumn("squares", squares)
    blocks = stored(
        by_length.repartitionByRange(F.desc("squares"), "id")
        .sortWithinPartitions(F.desc("squares"), "id")
        .mapInArrow(pack, f"{PACKED}, longest double"),
        "blocks",
    )
    groups = max(1, -(-queries.count() // QUERIES))
    packed = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")).agg(
        F.collect_list("id").alias("query_ids"), F.flatten(F.collect_list("vector")).alias("queries")
    )

    def sides(batch: pa.RecordBatch, row: int) -> tuple[_Side, _Side]:
        found = []
        for ids, flat in (("query_ids", "queries"), ("ids", "vectors")):
            own = batch.column(ids)[row].values.to_numpy()
            found.append(_Side(own, _matrix(batch.column(flat)[row], len(own)), rotation.value))
        return found[0], found[1]

    def first_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floors = []
            for row in range(batch.num_rows):
                own, block = sides(batch, row)
                scores = own.vectors @ block.vectors.T
                scores[own.ids[:, None] == block.ids[None, :]] = -np.inf
                distinct = len(np.unique(block.ids)) == len(block.ids)
                enough = distinct and len(block.ids) > k
                floors.append(np.partition(scores, -k, axis=1)[:, -k] if enough else np.full(len(own.ids), -np.inf))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("part", "query_ids", "queries")), pa.array(floors, pa.list_(pa.float64()))],
                ["part", "query_ids", "queries", "floors"],
            )

    longest = blocks.orderBy(F.desc("longest")).limit(1).select("ids", "vectors")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part")
    ready = stored(
        packed.join(longest.select("ids", "vectors", every), "part").mapInArrow(
            first_floors, "part long, query_ids array<long>, queries array<double>, floors array<double>"
        ),
        "queries",
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, block = sides(batch, row)
                found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
                for at, left, score in _scores(own, block, batch.column("floors")[row].values.to_numpy()):
                    best = np.lexsort((block.ids[left], -score))
                    if len(np.unique(block.ids)) == len(block.ids):
                        best = best[:k]
                    found.append((np.full(len(best), own.ids[at]), block.ids[left][best], score[best]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "id", "score"])

    pairs = blocks.select("ids", "vectors", every).join(ready, "part")
    scored = pairs.mapInArrow(search, "query_id long, id long, score double")
    best = scored.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score"
    )
