"""Toxicity scores from a logistic regression trained online with FTRL-proximal.

A text is the set of its hashed words, pairs of neighbouring words and pairs
with one word between them. Every weight has its own learning rate, which
falls with the gradients it has seen, and an L1 threshold keeps weights at
zero until the evidence is strong, so the model is a short list of weights
that every worker can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.llm.text import free_memory, limit_batches

# Weights in the model, a power of two: four megabytes at any size of corpus.
FEATURES = 1 << 20
NEXT, AFTER_NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Settings:
    """Training settings: ``rows`` bounds the labelled texts that are used."""

    rows: int = 20_000
    epochs: int = 8
    rate: float = 1.0
    damping: float = 1.0
    l1: float = 5.0
    l2: float = 1.0


def term_hashes(text: Column) -> Column:
    """A hash for each run of letters or digits of the lower-case text."""
    terms = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(terms, ""), lambda w: F.xxhash64(w))


def features(terms: np.ndarray) -> np.ndarray:
    """Positions of a text's weights: its words, pairs and one-word skip pairs."""
    h = terms.view(np.uint64)
    pairs = h[:-1] * NEXT + h[1:]
    skips = h[:-2] * AFTER_NEXT + h[2:]
    mixed = np.concatenate([h, pairs, skips])
    return np.unique((mixed ^ (mixed >> np.uint64(32))) % np.uint64(FEATURES)).astype(np.int32)


def _probability(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit(texts: list[np.ndarray], labels: list[int], settings: Settings) -> tuple[np.ndarray, float]:
    """Weights and intercept for texts given by their feature positions."""
    # Half a row of either class and one more clean row: without rows, texts count as clean.
    share = (sum(labels) + 0.5) / (len(labels) + 2)
    intercept = float(np.log(share / (1 - share)))
    z = np.zeros(FEATURES)
    squares = np.zeros(FEATURES)

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        pull = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
        return -pull / ((settings.damping + np.sqrt(squares)) / settings.rate + settings.l2)

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for row in order.permutation(len(texts)):
            at = texts[row]
            own_z, own_squares = z[at], squares[at]
            w = weights(own_z, own_squares)
            gradient = _probability(intercept + w.sum()) - labels[row]
            grown = own_squares + gradient**2
            z[at] = own_z + gradient - (np.sqrt(grown) - np.sqrt(own_squares)) / settings.rate * w
            squares[at] = grown
    return weights(z, squares), intercept


def _labelled(docs: DataFrame, labels: DataFrame, settings: Settings) -> DataFrame:
    """At most ``settings.rows`` labelled texts, chosen by a hash of their keys."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.rows)
    )
    return docs.join(F.broadcast(chosen), "doc_id").select("terms", "toxic")


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: Settings = Settings(),
) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in
    either are left out, and of repeated keys the higher label counts. The
    model is fitted in one task on at most ``settings.rows`` labelled texts,
    then broadcast; every text is scored whole. Null and empty texts get the
    base rate. Without usable labels every text gets 0.25.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    labelled = _labelled(
        docs.select(F.col(key).alias("doc_id"), term_hashes(F.col(text)).alias("terms")),
        labels.select("doc_id", F.col("toxic").cast("int")),
        settings,
    )

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(x.values.to_numpy()) for x in batch.column("terms")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), batch.column("toxic")], ["at", "toxic"]
            )
        free_memory()

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += [x.values.to_numpy() for x in batch.column("at")]
            marks += batch.column("toxic").to_pylist()
        weights, intercept = fit(texts, marks, settings)
        used = np.flatnonzero(weights)
        texts.clear()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1)), pa.array(np.append(weights[used], intercept))],
            ["at", "weight"],
        )
        free_memory()

    rows = (
        labelled.mapInArrow(positions, "at array<int>, toxic int")
        .repartition(1)
        .mapInArrow(train, "at long, weight double")
        .toPandas()
    )
    dense = np.zeros(FEATURES, dtype=np.float32)
    known = rows[rows["at"] >= 0]
    dense[known["at"].to_numpy(dtype=np.int64)] = known["weight"]
    intercept = float(rows.loc[rows["at"] < 0, "weight"].iloc[0])
    model = spark.sparkContext.broadcast(dense)

    @F.pandas_udf("double")
    def score(terms: pd.Series) -> pd.Series:
        return terms.map(lambda x: _probability(intercept + float(model.value[features(x)].sum())))

    return docs.withColumn("toxicity", score(term_hashes(F.col(text))))
