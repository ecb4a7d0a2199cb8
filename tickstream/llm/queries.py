"""The operators applied to the tables of a data folder.

Each function takes ``(spark, folder)`` and returns one row per document, pair
or match, with digests in place of long texts and lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import (
    bpe,
    chat_format,
    decontaminate,
    jaccard_join,
    line_dedup,
    ngram_lm,
    pii,
    prefix_trie,
    secret_scan as scan,
    sharding,
    source_divergence,
    topk,
    toxicity,
)
from tickstream.llm.text import fold_of, stored
from tickstream.sources.catalog import load

SHARDS = 16
TOKENIZER = "word_bpe_49k.json"


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _joined(spans: Column) -> Column:
    """Spans with ``kind``, ``start`` and ``end`` as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages as text, without the lines that are boilerplate on their host."""
    pages = load(spark, folder, "pages").select(
        "page_id",
        line_dedup.host(F.col("url")).alias("host"),
        line_dedup.visible_text(F.col("html")).alias("text"),
    )
    # Stored, as counting and cleaning both read the text and HTML takes long to strip.
    return line_dedup.drop_boilerplate(stored(pages, "page-text"), site="host")


def bpe_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    tokens = bpe.tokenize(docs, _tokenizer_file())
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(F.col("decoded_text")).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the shuffled shards, and where with one shard more."""
    shards = sharding.write_shards(load(spark, folder, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        sharding.text_size(F.col("text")).alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of all documents under a model of nine tenths of them."""
    docs = load(spark, folder, "documents").select(
        "doc_id", (fold_of(F.col("doc_id"), 10) == 0).alias("held_out"), "text"
    )
    texts = ngram_lm.with_words(docs).drop("text")
    model = ngram_lm.train(texts.where("not held_out"))
    return ngram_lm.score(texts, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, from a model of four fifths of the labels."""
    held_out = fold_of(F.col("doc_id"), 5) == 0
    docs = load(spark, folder, "documents").select("doc_id", "text")
    labels = load(spark, folder, "labels").where(~held_out)
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.find_leaks(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, as counts and spans."""
    found = pii.find_personal_data(load(spark, folder, "documents"))

    def spans(kinds: list[str]) -> Column:
        return F.flatten(F.array(*map(pii.of_kind, kinds)))

    base = list(pii.PATTERNS)
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in base]
    return found.select(
        "doc_id", *counts, _sha256(_joined(spans(base))).alias("base_sha256"), _joined(spans(pii.KINDS)).alias("spans")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more."""
    return jaccard_join.jaccard_groups(load(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, as counts and spans."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", scan.find_secrets(F.col("text")).alias("found"))
    base = ["assign", "access", "hex"]

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        _sha256(_joined(F.filter("found", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding, in steps of 1/64.

    Embeddings with null or non-finite components take no part. They go before
    the rounding, which would turn NaN and infinity into ordinary numbers.
    """
    finite = load(spark, folder, "embeddings").where(topk.is_finite(F.col("embedding")))
    vectors = finite.select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("vector"),
    )
    found = topk.top_inner_products(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words typical of each."""
    return source_divergence.source_divergence(load(spark, folder, "documents"))


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Digests of what the training windows of all conversations hold, read back from them."""
    return chat_format.read_back(chat_format.format_chats(conversations, _tokenizer_file()))


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of conversations that fork from the first of their hundred.

    Up to five turns, by the id's CRC-32, come from that conversation.
    """
    conv_id = F.col("conv_id")
    head = F.crc32(F.encode(conv_id.cast("string"), "UTF-8")) % 6
    conversations = load(spark, folder, "conversations")
    return prefix_trie.prefix_trie(conversations, base=conv_id - F.pmod(conv_id, F.lit(100)), head=head)
