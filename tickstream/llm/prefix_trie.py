"""The prefix trie of conversations, also where they are stored as forks.

Conversations that begin alike share the first nodes of a trie, so the trie
shows what a cache of prefixes or a merged training sample can save. A fork
is stored as its own turns and a reference: it takes over the first turns of a
base conversation. Its text is never put together.

A run of turns has a fingerprint ``(length, sum)``. Fingerprints form a
monoid: ``(m, s)`` followed by ``(n, t)`` is ``(m + n, s + B^m * t)``, so a
fork's prefixes come from the product of the base's head and that of its own
turns. Sums are held modulo three primes. Equal fingerprints could still hide
different turns, so every turn carries a reference to its content; if the last
turns of a node's members and, by induction, all turns before agree, the node
is what it seems. If not, everything is done again with other numbers.
"""

from __future__ import annotations

import hashlib
import itertools
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.text import stored

# The three greatest primes of 31 bits whose products fit into a long.
PRIMES = (2147483647, 2147483629, 2147483587)
SUMS = ("a", "b", "c")
NODE = ["depth", *SUMS]
# Bits of a conversation's id within a block of ids that are joined in one go.
BLOCK_BITS = 12


class Fingerprints:
    """The monoid's arithmetic as column expressions, one random base for each prime."""

    def __init__(self, seed: int) -> None:
        self.seed = seed
        draw = random.Random(seed)
        self.bases = [draw.randrange(1 << 20, p) for p in PRIMES]

    def _power(self, k: int, exponent: Column) -> Column:
        """``base ** exponent`` modulo the prime, a byte of the exponent at a time."""
        p, product = PRIMES[k], None
        for shift in (0, 8, 16, 24):
            step = pow(self.bases[k], 1 << shift, p)
            # One literal, which is read once; an array of 256 expressions would take long to plan.
            table = F.split(F.lit(",".join(str(pow(step, i, p)) for i in range(256))), ",").cast("array<long>")
            factor = F.get(table, F.shiftright(exponent, shift).bitwiseAND(F.lit(255)).cast("int"))
            product = factor if product is None else product * factor % p
        return product

    def turn(self, k: int) -> Column:
        """A turn's own number, from its content reference."""
        return F.pmod(F.xxhash64(F.lit(self.seed * 3 + k), "content", "content_2"), F.lit(PRIMES[k]))

    def placed(self, k: int, position: Column) -> Column:
        """A turn's part of the sum when it stands at ``position``."""
        return self.turn(k) * self._power(k, position) % PRIMES[k]

    def followed_by(self, k: int, length: Column, first: Column, second: Column) -> Column:
        """The sum of two runs, the first of which has ``length`` turns."""
        return (first + self._power(k, length) * second) % PRIMES[k]


def _turns(conversations: DataFrame, base: Column | None, head: Column | None) -> DataFrame:
    """Every turn with its ``position``, content reference and number of characters."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    digest = F.sha2(F.encode(F.concat(F.length(role), F.lit(":"), role, text), "UTF-8"), 256)
    referred = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.length(text).alias("chars"), digest.alias("digest")
    )
    # 120 bits of a SHA-256 tell contents apart; whole numbers aggregate faster than text.
    numbers = [F.conv(F.substring("digest", at, 15), 16, 10).cast("long").alias(name) for at, name in ((1, "content"), (16, "content_2"))]
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "content", "content_2")
    return referred.select("conv_id", "turn", "chars", *numbers).select(
        "*",
        (F.row_number().over(in_order) - 1).cast("long").alias("position"),
        F.count("*").over(Window.partitionBy("conv_id")).alias("length"),
        (F.lit(None) if base is None else base).cast("long").alias("base"),
        (F.lit(0) if head is None else head).cast("long").alias("head"),
    )


def _with_products(turns: DataFrame, monoid: Fingerprints) -> DataFrame:
    """``turns`` with the sums of all turns so far, and of those after the replaced head."""
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    own = F.col("position") >= F.col("head")
    sums = {}
    for k, name in enumerate(SUMS):
        sums[name] = F.sum(monoid.placed(k, F.col("position"))).over(so_far) % PRIMES[k]
        placed = F.when(own, monoid.placed(k, F.greatest(F.col("position") - F.col("head"), F.lit(0))))
        sums[f"own_{name}"] = F.coalesce(F.sum(placed).over(so_far), F.lit(0)) % PRIMES[k]
    return turns.drop("turn").withColumns(sums)


def _prefixes(turns: DataFrame, monoid: Fingerprints) -> DataFrame:
    """One row for each conversation and prefix of its rebuilt turns, the empty one included."""
    content = ["content", "content_2", "chars"]
    forks = turns.where("position = 0").select("conv_id", "length", "base", "head")
    wanted = forks.where("head > 0").withColumn("position", F.explode(F.sequence(F.lit(0), F.col("head") - 1)))
    bases = turns.select(F.col("conv_id").alias("base"), "position", F.col("length").alias("base_length"), *SUMS, *content)
    last = F.col("position") + 1 == F.least("head", "base_length")
    heads = stored(
        wanted.join(bases, ["base", "position"]).select(
            "conv_id", (F.col("position") + 1).alias("depth"), *SUMS, *content,
            last.alias("whole"), (last & (F.col("length") <= F.col("head"))).alias("ends"),
        ),
        "heads",
    )
    products = heads.where("whole").select("conv_id", F.col("depth").alias("taken"), *[F.col(s).alias(f"head_{s}") for s in SUMS])
    forks = forks.join(products, "conv_id", "left").fillna(0, ["taken", *[f"head_{s}" for s in SUMS]])
    own = turns.where("position >= head").drop("base", "head", "length").join(forks, "conv_id")
    joined = [
        monoid.followed_by(k, F.col("taken"), F.col(f"head_{s}"), F.col(f"own_{s}")).alias(s) for k, s in enumerate(SUMS)
    ]
    zero = F.lit(0).cast("long")
    columns = ["conv_id", *NODE, *content, "ends"]
    return (
        own.select(
            "conv_id", (F.col("taken") + F.col("position") - F.col("head") + 1).alias("depth"), *joined, *content,
            (F.col("position") + 1 == F.col("length")).alias("ends"),
        )
        .unionByName(heads.select(columns))
        .unionByName(
            forks.select(
                "conv_id", *[zero.alias(c) for c in [*NODE, "content", "content_2"]], F.lit(0).alias("chars"),
                ((F.col("taken") == 0) & (F.col("length") <= F.col("head"))).alias("ends"),
            )
        )
    )


def _nodes(prefixes: DataFrame, monoid: Fingerprints) -> tuple[DataFrame, bool]:
    """The trie's nodes with the key of their parents, and whether all members of each agree."""
    found = stored(
        prefixes.groupBy(NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("chars").alias("chars"),
            F.min("content").alias("content"),
            F.min("content_2").alias("content_2"),
            ((F.min("content") == F.max("content")) & (F.min("content_2") == F.max("content_2"))).alias("agree"),
        ),
        "trie-nodes",
    )
    above = F.col("depth") - 1
    parents = {
        f"parent_{s}": F.when(above >= 0, F.pmod(F.col(s) - monoid.placed(k, F.greatest(above, F.lit(0))), F.lit(PRIMES[k])))
        for k, s in enumerate(SUMS)
    }
    nodes = found.withColumns({"parent_depth": F.when(above >= 0, above), **parents})
    return nodes.drop("agree", "content", "content_2"), found.where("not agree").isEmpty()


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node from its blocks of ids, which follow each other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    schema = pa.schema({**dict.fromkeys(NODE, pa.int64()), "ends_sha256": pa.string()})
    done = []
    for node, blocks in itertools.groupby(rows, key=lambda row: [row[c] for c in NODE]):
        digest = hashlib.sha256()
        for i, block in enumerate(blocks):
            digest.update((("," if i else "") + block["ids"]).encode())
        done.append({**dict(zip(NODE, node)), "ends_sha256": digest.hexdigest()})
        if len(done) == 10_000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    yield pa.RecordBatch.from_pylist(done, schema)


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids.

    Ids are sorted and joined in blocks first, so the one task that must hash a
    node's ids in order gets a few long texts and keeps one at a time.
    """
    ended = prefixes.where("ends").select(*NODE, "conv_id", F.shiftright("conv_id", BLOCK_BITS).alias("block"))
    blocks = ended.groupBy(*NODE, "block").agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    in_order = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
    return in_order.mapInArrow(_hash_in_order, ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string")


def prefix_trie(conversations: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """The nodes of the trie over all conversations, with what shared prefixes save.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``base``
    and ``head`` are expressions of ``conv_id``: a conversation's first ``head``
    turns are replaced by the first ``head`` turns of conversation ``base``,
    or by fewer if it has fewer, or by none if there is no such conversation.

    A node stands for a distinct sequence of turns that some conversations
    start with, its members; the root for the empty one. Returned are the
    smallest member (``conv_id``, with ``depth`` the node's key), its parent's
    (null for the root), the numbers of members, children and childless nodes
    below or at it, the characters saved below or at it by keeping every last
    turn once instead of once for each member, and the SHA-256 of the ids,
    comma-joined, of the members that end there.

    A null role or text counts as empty and a null turn comes first. Turns
    with equal numbers are ordered by a digest of their content, and repeated
    rows stay. Rows without ``conv_id`` are left out, an empty table has no
    nodes, and other columns are ignored.
    """
    turns = stored(_turns(conversations.select("conv_id", "turn", "role", "text"), base, head), "turns")
    for seed in itertools.count():
        monoid = Fingerprints(seed)
        products = stored(_with_products(turns, monoid), "products")
        prefixes = stored(_prefixes(products, monoid), "prefixes")
        nodes, agree = _nodes(prefixes, monoid)
        if agree:
            break

    parent = [f"parent_{c}" for c in NODE]
    children = nodes.where("depth > 0").groupBy(parent).agg(F.count("*").alias("n_children"))
    weighed = stored(
        nodes.join(children.select(*[F.col(p).alias(c) for p, c in zip(parent, NODE)], "n_children"), NODE, "left")
        .fillna(0, ["n_children"])
        .withColumns({
            "saved": (F.col("n_convs") - 1) * F.col("chars"),
            "leaf": (F.col("n_children") == 0).cast("long"),
        }),
        "weighed-nodes",
    )
    # A conversation stands for the nodes whose smallest member it is; these are the last ones on its path. So a node's
    # subtree holds all nodes for which its members stand, except those above it.
    stands_for = weighed.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    below = (
        prefixes.select("conv_id", *NODE)
        .join(stands_for, "conv_id")
        .groupBy(NODE)
        .agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("all_leaves"))
    )
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    passed = {n: F.coalesce(F.sum(c).over(above), F.lit(0)) for n, c in (("saved_above", "saved"), ("leaves_above", "leaf"))}
    parents = nodes.select(*[F.col(c).alias(p) for p, c in zip(parent, NODE)], F.col("conv_id").alias("parent_conv_id"))
    return (
        weighed.withColumns(passed)
        .join(below, NODE, "left")
        .join(_ends(prefixes), NODE, "left")
        .join(parents, parent, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            (F.coalesce("all_leaves", F.lit(0)) - F.col("leaves_above")).alias("n_leaves"),
            (F.coalesce("all_saved", F.lit(0)) - F.col("saved_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
