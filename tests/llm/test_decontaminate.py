"""Benchmark items in documents, against a plain-Python search."""

from __future__ import annotations

import random
import re

from tickstream.llm.decontaminate import drop_contaminated, find_leaks

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def _grams(text, size):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}, len(words)


def _leaks(docs, items):
    found = set()
    for item_id, item in items:
        size = min(5, _grams(item, 1)[1])
        wanted = _grams(item, size)[0] if size else set()
        for doc_id, text in docs:
            shared = len(wanted & _grams(text, size)[0])
            if shared and 100 * shared >= 80 * len(wanted):
                found.add((doc_id, item_id, len(wanted), shared))
    return found


def test_leaks_equal_a_plain_search(spark):
    draw = random.Random(3)

    def text(words):
        return " ".join(draw.choice("abcdefgh") + draw.choice("xyz") for _ in range(words))

    items = [(i, text(1 + i % 30)) for i in range(60)] + [(60, None), (61, " ?! "), (62, items_text := text(40)), (63, items_text)]
    docs = [(None, None), (1000, ""), (1001, "ax")]
    for i in range(80):
        item = items[draw.randrange(60)][1].split()
        if i % 3 == 0:
            item[draw.randrange(len(item))] = "changed"
        docs.append((i, f"{text(draw.randint(0, 60))}, {' '.join(item).upper()}! {text(20)}"))
    docs += [docs[-1], (2000, items_text)]
    rows = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    found = {(r.doc_id, r.item_id, r.item_ngrams, r.shared_ngrams) for r in rows}
    assert found == _leaks(docs, items)
    assert len(rows) == len(found) and {min(5, len(items[i][1].split())) for _, i, _, _ in found} == {1, 2, 3, 4, 5}


def test_rows_are_judged_one_by_one(spark):
    item = "which of these rivers is the longest in europe"
    clean, leak = "nothing to see here at all today", f"question: {item}?"
    docs = [(None, clean), (None, leak), (None, None), (1, clean), (1, leak), (2, leak)]
    kept = drop_contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, item)], ITEMS))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, clean), (None, None), (1, clean)], key=str)


def test_least_words_leaves_short_items_out(spark):
    docs = spark.createDataFrame([(1, "yes it is")], DOCS)
    items = spark.createDataFrame([(1, "yes"), (2, "it is")], ITEMS)
    assert {r.item_id for r in find_leaks(docs, items).collect()} == {1, 2}
    assert {r.item_id for r in find_leaks(docs, items, least_words=2).collect()} == {2}
