"""Similarity join of texts on the Jaccard measure of their word n-grams.

The global n-gram order is cut into fragments, and every fragment gets its part
of all sets. N-grams that only one set holds can't be part of an overlap, so
they end there. The rest have a second order, rare ones first: two sets that
are similar enough must share an n-gram among the first few of both. Sets that
do form clusters, which hold every possible link. In a cluster, each fragment
of its n-grams gives a partial overlap for every pair of sets, and the sum over
the fragments is the exact overlap.

Equal sets are one node throughout, so copies cost one row each. A large
cluster is dealt out in blocks, and a pair of blocks returns only as many
links as connect what it found to be linked, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickstream.llm.components import connected_components
from tickstream.llm.text import free_memory, limit_batches, stored, word_hashes

# N-grams in a fragment of the order, about, and the fewest fragments.
FRAGMENT_NGRAMS = 4_000_000
LEAST_FRAGMENTS = 64
# N-grams that a task holds before it cuts them up.
HELD_NGRAMS = 500_000
# Sets in a block of a cluster, and n-grams of a cluster compared at once.
BLOCK_SETS = 128
COMPARED_NGRAMS = 4096

_FACTORS = np.random.default_rng(5).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(words: pa.ListArray, size: int) -> Iterator[np.ndarray]:
    """For each list of word hashes, the sorted distinct hashes of its n-grams.

    A list shorter than ``size`` has one n-gram, the whole list; an empty one has none.
    """
    values = words.values.to_numpy(zero_copy_only=False).view(np.uint64)
    offsets = words.offsets.to_numpy()
    for start, end in zip(offsets[:-1], offsets[1:]):
        own, span = values[start:end], min(size, end - start)
        if not span:
            yield own
            continue
        grams = np.zeros(len(own) - span + 1, dtype=np.uint64)
        for k in range(span):
            grams += own[k : k + len(grams)] * _FACTORS[k]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
        yield np.unique(grams)


def _node(grams: np.ndarray) -> int:
    """One number for a set of n-grams; equal sets have equal numbers."""
    mixed = grams * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    low = int((mixed * np.uint64(0xC2B2AE3D27D4EB4F)).sum(dtype=np.uint64))
    return (low ^ (len(grams) * 0x165667B19E3779F9)) % 2**64 - 2**63


def _linked(left: list, right: list, sizes: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` are similar, from summed partial overlaps.

    ``sizes`` are those of the whole sets; n-grams that no other set holds may be missing.
    """
    grams = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    shared = np.intersect1d(grams[0], grams[1])
    overlap = np.zeros((len(left), len(right)))
    for at in range(0, len(shared), COMPARED_NGRAMS):
        fragment = shared[at : at + COMPARED_NGRAMS]
        held = []
        for side, own, owner in zip((left, right), grams, owners):
            column = np.minimum(np.searchsorted(fragment, own), len(fragment) - 1)
            inside = fragment[column] == own
            matrix = np.zeros((len(side), len(fragment)), dtype=np.float32)
            matrix[owner[inside], column[inside]] = 1
            held.append(matrix)
        overlap += held[0] @ held[1].T
    return 100 * overlap >= percent * (sizes[0][:, None] + sizes[1][None, :] - overlap)


def _spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links, as (row, column), that connect all that ``linked`` connects, without cycles."""
    rows, _ = linked.shape
    parent = list(range(sum(linked.shape)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for row, column in np.argwhere(linked).tolist():
        a, b = root(row), root(rows + column)
        if a != b:
            parent[a] = b
            yield row, column


def _fragments(texts: DataFrame, size: int, fragments: int) -> DataFrame:
    """Every fragment's part of the sets, as runs of n-grams with the node they belong to."""
    shift = np.uint64(65 - fragments.bit_length())

    def cut(nodes: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        grams = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        fragment = (grams >> shift).astype(np.int64)
        order = np.argsort(fragment, kind="stable")
        grams, owners = grams[order], owners[order]
        cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
        known, rows = np.array(nodes, np.int64), []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                starts = np.flatnonzero(np.diff(owners[a:b], prepend=-1))
                lengths = np.diff(np.append(starts, b - a)).astype(np.uint32)
                rows.append((i, known[owners[a:b][starts]].tobytes(), lengths.tobytes(), grams[a:b].tobytes()))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["fragment", "nodes", "lengths", "grams"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        nodes, sets, held = [], [], 0
        for batch in batches:
            for grams in ngram_sets(batch.column("words"), size):
                node = _node(grams)
                if len(grams) and node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(grams)
                    held += len(grams)
                if held > HELD_NGRAMS:
                    yield cut(nodes, sets)
                    nodes, sets, held = [], [], 0
        yield cut(nodes, sets)
        seen.clear()
        nodes, sets = [], []
        free_memory()

    return texts.select("words").mapInArrow(run, "fragment long, nodes binary, lengths binary, grams binary")


def _shared_ngrams(parts: pa.Table) -> pa.Table:
    """``node``, ``gram`` and ``held`` (by how many nodes) of a fragment's n-grams in two nodes or more."""
    nodes, lengths, grams = (
        np.frombuffer(b"".join(parts[c].to_pylist()), kind)
        for c, kind in (("nodes", np.int64), ("lengths", np.uint32), ("grams", np.int64))
    )
    nodes = np.repeat(nodes, lengths)
    order = np.argsort(grams)
    ordered = grams[order]
    same = ordered[1:] == ordered[:-1]
    several = order[np.append(same, False) | np.insert(same, 0, False)] if len(order) else order
    nodes, grams = nodes[several], grams[several]
    order = np.lexsort((nodes, grams))
    nodes, grams = nodes[order], grams[order]
    if len(order):  # a text copied in several tasks has sent its set more than once
        new = np.insert((grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1]), 0, True)
        nodes, grams = nodes[new], grams[new]
    _, inverse, counts = np.unique(grams, return_inverse=True, return_counts=True)
    held = counts[inverse]
    kept = held > 1
    return pa.table({"node": nodes[kept], "gram": grams[kept], "held": held[kept]})


def jaccard_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    Words are runs between ASCII white space, with A-Z in lower case. A text's
    set holds its distinct n-grams of ``size`` words, or the whole text if it
    is shorter. Two documents link when 100 * intersection >= percent * union.

    Returns one row for each row of ``docs``: the key, ``n_shingles`` (the
    set's size), ``component_id`` (the smallest key reachable by links) and
    ``n_similar`` (how many other distinct sets it links with). Null, empty
    and blank texts have no n-grams and link with nothing. Rows that repeat a
    key each keep their own result. A null key never becomes a
    ``component_id`` while its group has another one. Other columns of
    ``docs`` are not read.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col(key).alias("doc_id"), word_hashes(F.col(text)).alias("words"))

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(_node(grams), len(grams)) for grams in ngram_sets(batch.column("words"), size)]
            columns = list(zip(*found)) or [(), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "node", "n"]
            )
        free_memory()

    def shared_ngrams(parts: pa.Table) -> pa.Table:
        found = _shared_ngrams(parts)
        free_memory()
        return found

    id_type = texts.schema["doc_id"].dataType.simpleString()
    members = stored(texts.mapInArrow(nodes_of, f"doc_id {id_type}, node long, n long"), "members")
    total = members.agg(F.sum("n")).first()[0] or 0
    fragments = max(LEAST_FRAGMENTS, 1 << (total // FRAGMENT_NGRAMS).bit_length())
    shared = (
        _fragments(texts, size, fragments)
        .groupBy("fragment")
        .applyInArrow(shared_ngrams, "node long, gram long, held long")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("held", "gram"))).alias("grams"))
        .select("node", F.col("grams.gram").alias("grams"))
    )
    # A similar set holds at least this many of a set's n-grams. In the order
    # by rarity, those of one set alone come first and take up the rest.
    least = F.ceil(F.col("n") * percent / 100)
    sets = stored(
        shared.join(members.groupBy("node").agg(F.max("n").alias("n")), "node")
        .where(F.size("grams") >= least)
        .select("node", "n", "grams", F.slice("grams", 1, (F.size("grams") - least + 1).cast("int")).alias("firsts")),
        "sets",
    )

    # Sets that share a first n-gram, in order of size: where neighbours are
    # too unlike in size to be similar, all before are too unlike all after.
    by_size = Window.partitionBy("gram").orderBy("n", "node")
    near = (
        sets.select("node", "n", F.explode("firsts").alias("gram"))
        .select("node", "n", F.lag("node").over(by_size).alias("a"), F.lag("n").over(by_size).alias("m"))
        .where(100 * F.col("m") >= percent * F.col("n"))
        .select("a", F.col("node").alias("b"))
        .distinct()
    )
    clusters = connected_components(near).withColumnRenamed("component", "cluster")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("long").alias("blocks"))
    # One row for each pair of blocks in a cluster; most clusters are a single block.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = (
        clusters.join(blocks, "cluster")
        .join(sets.select("node", "n", "grams"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", other)
        .groupBy("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        .agg(*[F.collect_list(c).alias(c) for c in ("block", "node", "n", "grams")])
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for row in range(batch.num_rows):
                low, high = batch.column("low")[row].as_py(), batch.column("high")[row].as_py()
                block, nodes, sizes = (batch.column(c)[row].values.to_numpy() for c in ("block", "node", "n"))
                grams = [s.values.to_numpy() for s in batch.column("grams")[row]]
                sides = [np.flatnonzero(block == side) for side in (low, high)]
                left, right = ([grams[i] for i in side] for side in sides)
                if not (left and right):
                    continue
                a, b = (nodes[side].tolist() for side in sides)
                linked = _linked(left, right, [sizes[side] for side in sides], percent)
                if low == high:
                    np.fill_diagonal(linked, False)
                else:
                    found += [(y, y, n) for y, n in zip(b, linked.sum(axis=0).tolist()) if n]
                found += [(x, x, n) for x, n in zip(a, linked.sum(axis=1).tolist()) if n]
                found += [(a[x], b[y], 0) for x, y in _spanning(linked)]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])
        free_memory()

    links = stored(pairs.mapInArrow(link, "a long, b long, n long"), "links")
    groups = connected_components(links)
    similar = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_similar"))
    grouped = stored(
        members.join(groups.join(similar, "node"), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        ),
        "grouped",
    )
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.join(smallest, "component").select(
        F.col("doc_id").alias(key),
        F.col("n").alias("n_shingles"),
        own.alias("component_id"),
        F.coalesce("n_similar", F.lit(0)).alias("n_similar"),
    )
