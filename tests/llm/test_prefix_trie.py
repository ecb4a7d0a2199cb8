"""The prefix trie against one built in plain Python, on small made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tickstream.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, base string"


def digest(role, text):
    return hashlib.sha256(f"{len(role)}:{role}{text}".encode()).hexdigest()


def brute_force(rows, base, head):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        turns[conv_id].append((turn is not None, turn or 0, digest(role, text), role, text))
    chats = {c: [(role, text) for *_, role, text in sorted(own)] for c, own in turns.items() if c is not None}
    members = defaultdict(list)
    for c, own in chats.items():
        whole = chats.get(base(c), [])[: head(c)] + own[head(c) :]
        for depth in range(len(whole) + 1):
            members[tuple(whole[:depth])].append((c, depth == len(whole)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    first = {node: min(c for c, _ in own) for node, own in members.items()}
    ends = {node: ",".join(str(c) for c in sorted(c for c, ended in own if ended)) for node, own in members.items()}
    return Counter(
        (first[n], len(n), first[n[:-1]] if n else None, len(members[n]), children[n], leaves[n], saved[n],
         hashlib.sha256(ends[n].encode()).hexdigest())
        for n in members
    )


def chats(seed):
    """Short chats that often begin alike, with repeated, null and unnumbered turns."""
    draw, rows = random.Random(seed), []
    for c in [*range(60), 5_000, 5_001, 9_007]:
        for turn in range(draw.choice([1, 2, 3, 8])):
            text = draw.choice(["hi", "hi", "é🙂", "", None, f"only {c}"]) if turn else draw.choice(["hello", "hey"])
            rows.append((c, draw.choice([turn, turn, turn, 1, None]), draw.choice(["user", "user", "assistant", None]), text))
    rows += rows[:7]
    rows += [(c, t, "user", "same") for c in range(100, 130) for t in range(3)]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)


def test_forked_chats_equal_brute_force(spark):
    conv_id = F.col("conv_id")
    rows = chats(1)
    found = trie.prefix_trie(table(spark, [*rows, (None, 0, "user", "no id")]), base=conv_id - conv_id % 10, head=conv_id % 4)
    assert Counter(map(tuple, found.collect())) == brute_force(rows, lambda c: c - c % 10, lambda c: c % 4)


def test_whole_chats_equal_brute_force(spark):
    rows = chats(2)
    found = trie.prefix_trie(table(spark, rows))
    assert Counter(map(tuple, found.collect())) == brute_force(rows, lambda c: c, lambda c: 0)


def test_clashing_fingerprints_are_noticed(spark, monkeypatch):
    honest = trie.Fingerprints.turn
    monkeypatch.setattr(trie.Fingerprints, "turn", lambda self, k: honest(self, k) if self.seed else F.lit(1).cast("long"))
    rows = chats(3)[:60]
    found = trie.prefix_trie(table(spark, rows))
    assert Counter(map(tuple, found.collect())) == brute_force(rows, lambda c: c, lambda c: 0)


def test_empty_table(spark):
    assert trie.prefix_trie(table(spark, [])).isEmpty()
