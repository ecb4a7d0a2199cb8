"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.llm.text import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``links``.

    ``links`` has the columns ``a`` and ``b``, numbers without nulls. Every
    round hangs the larger neighbours of each node on its smallest neighbour,
    then the smaller ones, until only stars remain; a chain of n nodes takes
    about log n rounds, and every round's links are stored. No node's
    neighbours are ever gathered in one place: minima are pre-aggregated and
    joined back.
    """
    current = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before, now = None, _state(current)
    while now != before:
        both = current.union(current.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = (
            both.join(least, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
            .distinct()
        )
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where(F.col("low") != F.col("least"))
        current = stored(
            smaller.select("low", "least").union(least).toDF("high", "low").distinct(), "links"
        )
        before, now = now, _state(current)
    roots = current.select("low", "low").distinct()
    return current.union(roots).toDF("node", "component")
