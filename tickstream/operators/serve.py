"""Serving views of the gold table and its upkeep: flat series, the latest
windows, an incremental merge, and a sampled recomputation check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.time import utc_date, utc_floor
from tickstream.operators.aggregate import summarize
from tickstream.operators.ticks import dedupe
from tickstream.session import checkpoint_root, scratch_path
from tickstream.sources.tables import path_exists


def series(gold: DataFrame, *measures: str) -> DataFrame:
    """Gold as a flat series: the window's start as ``timestamp``.

    With no ``measures`` both are kept. A table without a ``window`` column
    passes through unchanged.
    """
    if "window" not in gold.columns:
        return gold
    cols = list(measures) or ["avg_price", "total_volume"]
    return gold.select(F.col("window.start").alias("timestamp"), *cols)


def timeline(flat: DataFrame, last: int | None = None) -> DataFrame:
    """Oldest first; with ``last``, only the ``last`` newest rows, still
    oldest first. The top-k is planned as a per-partition top-k and a merge
    of ``last`` rows per partition, not a full sort."""
    if last is None:
        return flat.orderBy("timestamp")
    return flat.orderBy(F.col("timestamp").desc()).limit(last).orderBy("timestamp")


def _day(window: Column) -> Column:
    return utc_date(window["start"])


def merge_gold(source: DataFrame, target_path: str, fmt: str = "parquet") -> None:
    """Bring a day-partitioned gold table up to date with ``source``.

    Every window of ``source`` ends up exactly once, with the source's
    values; rows of other windows stay as they are. Only the days the source
    touches are rewritten (dynamic partition overwrite); the new content of
    those days is staged in the checkpoint folder first, because a table
    cannot be overwritten by a job that reads it. Merging the same source
    again leaves the table unchanged. A missing table is created. The source
    is computed once and stored, since the merge reads it three times.
    """
    spark = source.sparkSession
    src = source.select("window", "avg_price", "total_volume").withColumn("day", _day(F.col("window")))
    if not path_exists(spark, target_path):
        src.write.format(fmt).partitionBy("day").save(target_path)
        return
    source_path = scratch_path(spark, "gold-source")
    src.write.parquet(source_path)
    src = spark.read.schema(src.schema).parquet(source_path)
    touched = src.select("day").distinct()
    current = spark.read.format(fmt).load(target_path).join(touched, "day", "left_semi")
    keys = src.select(
        F.col("window.start").alias("_s"), F.col("window.end").alias("_e")
    )
    kept = current.join(
        keys,
        (F.col("window.start") == F.col("_s")) & (F.col("window.end") == F.col("_e")),
        "left_anti",
    )
    staged_path = scratch_path(spark, "gold-merge")
    src.unionByName(kept.select(*src.columns)).write.format(fmt).partitionBy("day").save(
        staged_path
    )
    staged = spark.read.format(fmt).load(staged_path)
    (
        staged.select("window", "avg_price", "total_volume", "day")
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .save(target_path)
    )


def write_partitioned_gold(gold: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a gold table partitioned by the day of its windows."""
    gold.withColumn("day", _day(F.col("window"))).write.format(fmt).mode("overwrite").partitionBy(
        "day"
    ).save(path)


def _same(a: Column, b: Column, rel: float) -> Column:
    both_nan = F.isnan(a) & F.isnan(b)
    exact = a == b
    # With an infinite value the allowed difference is infinite as well, and NaN sorts above all numbers.
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    close = finite & (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return F.coalesce(both_nan | exact | close, F.lit(False))


def spot_check(stored: DataFrame, silver_rows: DataFrame, fraction: float = 0.01, seed: int | None = None,
               rel: float = 1e-9) -> DataFrame:
    """Compare a Bernoulli sample of stored gold rows with a recomputation.

    Each stored row is drawn independently with probability ``fraction``.

    Only the sampled minutes are recomputed: silver rows are semi-joined to
    the sampled window starts before the de-duplication and the aggregate,
    so the work is proportional to the sample. ``silver_rows`` are valid
    ticks not yet de-duplicated (copies share their minute).
    """
    checkpoint_root(stored.sparkSession)
    # Drawn once and checkpointed: the sample is used twice below, and a
    # second evaluation over shuffled input could draw other rows.
    sample = (
        stored.sample(withReplacement=False, fraction=fraction, seed=seed)
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col("avg_price").alias("stored_avg_price"),
            F.col("total_volume").alias("stored_total_volume"),
        )
        .checkpoint()
    )
    minutes = sample.select(F.col("window_start").alias("minute")).distinct()
    rows = silver_rows.withColumn("minute", utc_floor("event_time", "minute")).join(
        minutes, "minute", "left_semi"
    )
    fresh = summarize(dedupe(rows.drop("minute"))).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "avg_price",
        "total_volume",
    )
    joined = sample.join(fresh, ["window_start", "window_end"], "left")
    matches = (
        F.col("avg_price").isNotNull()
        & F.col("total_volume").isNotNull()
        & _same(F.col("avg_price"), F.col("stored_avg_price"), rel)
        & _same(F.col("total_volume"), F.col("stored_total_volume"), rel)
    )
    return joined.select(
        "window_start",
        "stored_avg_price",
        "stored_total_volume",
        "avg_price",
        "total_volume",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )
