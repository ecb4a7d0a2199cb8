"""Search for benchmark items inside documents, by MinHash containment.

A short item inside a long document hardly changes the similarity of the two
sets, so the search is for containment: which share of the item's word n-grams
the document holds. An item's sketch is its k smallest n-gram hashes. Items
are partitioned by size, and each partition has a k large enough that a
document with the wanted containment must hold one of them, so nothing is
missed. Documents that hold one are then compared n-gram by n-gram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.fence import evaluate_once
from tickstream.llm.text import broadcast_up_to, stored

# Rows up to which a table of sketches or candidates is broadcast.
BROADCAST_ROWS = 500_000


def _words(df: DataFrame, keep: list[str], text: Column) -> DataFrame:
    """``keep`` and ``terms``, a hash for each word.

    Words are runs of letters or digits in lower case, so punctuation and
    layout make no difference.
    """
    terms = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return evaluate_once(df, keep, terms=F.transform(terms, lambda w: F.xxhash64(w)))


def _ngrams(size: int, last: Column) -> Column:
    """Hashes of the n-grams that start at words 0 to ``last``; words past the end don't count."""
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("terms", i + k) for k in range(size)]))


def _item_ngrams(items: DataFrame, size: int, least_words: int) -> DataFrame:
    """``item_id``, ``length`` and ``ngrams`` of the items; a short item is one n-gram of its own length."""
    words = _words(items.select("item_id", "text"), ["item_id"], F.col("text"))
    ngrams = F.array_distinct(_ngrams(size, F.greatest(F.size("terms") - size, F.lit(0))))
    length = F.least(F.size("terms"), F.lit(size)).alias("length")
    return evaluate_once(words.where(F.size("terms") >= max(least_words, 1)).select("*", length), ["item_id", "length"], ngrams=ngrams)


def _with_ngrams(df: DataFrame, keep: list[str], text: Column, sizes: list[int]) -> DataFrame:
    """``keep`` and ``ngrams``, the distinct hashes of the text's word n-grams of all ``sizes``."""
    words = _words(df, keep, text).where(F.size("terms") >= min(sizes))
    found = [F.when(F.size("terms") >= n, _ngrams(n, F.size("terms") - n)).otherwise(F.array().cast("array<bigint>")) for n in sizes]
    return evaluate_once(words, keep, ngrams=F.array_distinct(F.concat(*found)))


def _sketches(items: DataFrame, percent: int) -> DataFrame:
    """``gram`` and ``needed`` (the smallest document that can match) of each item's sketch."""
    n = F.size("ngrams")
    largest = F.pow(F.lit(2), F.ceil(F.log2(n)))  # of the item's size partition
    smallest = F.slice(
        F.array_sort("ngrams"), 1, F.floor(largest * (100 - percent) / 100).cast("int") + 1
    )
    return items.select("item_id", F.ceil(n * percent / 100).alias("needed"), F.explode(smallest).alias("gram"))


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: int = 5,
    percent: int = 80,
    least_words: int = 1,
) -> DataFrame:
    """One row for every document and item of which it holds ``percent`` or more.

    ``items`` has ``item_id`` and ``text``. Returns the document's key,
    ``item_id``, ``item_ngrams``, ``shared_ngrams`` and ``containment``. An item
    of fewer than ``size`` words is found where its words stand in a row;
    raise ``least_words`` to leave out items so short that they say nothing.
    Null and empty texts match nothing, and equal rows give one result.
    """
    own = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    benchmark = stored(_item_ngrams(items, size, least_words).distinct(), "items")
    sizes = [row["length"] for row in benchmark.select("length").distinct().collect()] or [size]
    sketches = stored(
        _sketches(benchmark, percent).groupBy("gram").agg(F.min("needed").alias("needed")), "sketches"
    )
    grams = _with_ngrams(own, ["doc_id"], F.col("text"), sizes).select(
        "doc_id", F.size("ngrams").alias("n"), F.explode("ngrams").alias("gram")
    )
    hits = stored(
        grams.join(broadcast_up_to(sketches, BROADCAST_ROWS), "gram")
        .where("n >= needed")
        .select("doc_id")
        .distinct(),
        "candidates",
    )
    candidates = broadcast_up_to(hits.withColumnRenamed("doc_id", "hit"), BROADCAST_ROWS)
    suspects = own.join(candidates, F.col("doc_id").eqNullSafe(F.col("hit")), "left_semi")
    item_grams = benchmark.select(
        "item_id", F.size("ngrams").alias("item_ngrams"), F.explode("ngrams").alias("gram")
    )
    shared = (
        _with_ngrams(suspects, ["doc_id"], F.col("text"), sizes)
        .select("doc_id", F.explode("ngrams").alias("gram"))
        .distinct()
        .join(item_grams, "gram")
        .groupBy("doc_id", "item_id", "item_ngrams")
        .agg(F.countDistinct("gram").alias("shared_ngrams"))
        .where(100 * F.col("shared_ngrams") >= percent * F.col("item_ngrams"))
    )
    return shared.select(
        F.col("doc_id").alias(key),
        "item_id",
        "item_ngrams",
        "shared_ngrams",
        (F.col("shared_ngrams") / F.col("item_ngrams")).alias("containment"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents in which :func:`find_leaks` finds an item.

    Each row is judged by its own text, whatever other rows with its id hold.
    """
    digest = F.md5(F.encode(text, "UTF-8"))
    texts = docs.select(digest.alias("digest"), F.col(text).alias("text"))
    leaks = stored(find_leaks(texts, items, "digest").select(F.col("digest").alias("leak")).distinct(), "leaks")
    return docs.join(broadcast_up_to(leaks, BROADCAST_ROWS), digest == leaks["leak"], "left_anti")
