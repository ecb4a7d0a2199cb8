"""Tick transforms of the bronze and silver layers.

Every function maps a DataFrame to a DataFrame and works unchanged on batch
and streaming input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.event_time import event_time
from tickstream.functions.fence import evaluate_once
from tickstream.functions.json import decode_ticks
from tickstream.schema import RECORD_KEY, TICK_KEY

_INF = float("inf")


def decode_records(topic: DataFrame, epoch_unit: str = "auto", keep=RECORD_KEY, is_object: str | None = None) -> DataFrame:
    """Topic records to wire fields plus ``event_time``.

    ``keep`` names record columns carried through (partition and offset by
    default). Only the payload and those columns are read, so a Parquet scan
    of the topic archive prunes everything else. ``is_object`` names a column
    to add that tells whether the payload is a JSON object.
    """
    decoded = decode_ticks(topic, "value", keep=list(keep), is_object=is_object)
    cols = [*keep, *([is_object] if is_object else []), "timestamp", "price", "volume"]
    return evaluate_once(decoded, cols, event_time=event_time(F.col("timestamp"), epoch_unit))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per topic record, a record being a distinct (partition, offset).

    An at-least-once sink can land a record twice as identical rows, so all
    columns take part: that gives a hash aggregate before and after the
    shuffle, where the key alone would sort the feed. Callers should narrow
    ``df`` to the columns they need first. Jobs that decode every record do so
    afterwards: each is decoded once, on all cores, also where the archive
    is a single file that one task reads.
    """
    return df.distinct()


def complete(df: DataFrame) -> Column:
    return F.col("price").isNotNull() & F.col("volume").isNotNull() & F.col("event_time").isNotNull()


def require_fields(df: DataFrame) -> DataFrame:
    """Keep rows whose price, volume and event time are all present."""
    return df.where(complete(df))


def stamp_ingest(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add ``ingest_ts``: the supplied clock, or the processing time.

    ``current_timestamp()`` is fixed once per query, which for a streaming
    query means once per micro-batch.
    """
    stamp = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn("ingest_ts", stamp)


def is_valid(finite_only: bool = False) -> Column:
    """``price > 0`` and ``volume >= 0``. Spark orders NaN above every number,
    so NaN passes; ``finite_only`` also rejects NaN and the infinities."""
    cond = (F.col("price") > 0) & (F.col("volume") >= 0)
    if finite_only:
        cond = cond & is_finite(F.col("price")) & is_finite(F.col("volume"))
    return cond


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def valid_ticks(df: DataFrame, finite_only: bool = False) -> DataFrame:
    """Keep ticks with a positive price and a non-negative volume."""
    return df.where(is_valid(finite_only))


def future_guard(df: DataFrame, clock=None, max_ahead: str = "1 hour") -> DataFrame:
    """Drop ticks whose event time is more than ``max_ahead`` past ``clock``
    (the processing time when ``clock`` is None). Past ticks always stay."""
    now = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.where(F.col("event_time") <= now + F.expr(f"INTERVAL {max_ahead}"))


def dedupe(df: DataFrame, keys=TICK_KEY) -> DataFrame:
    """One row per distinct tick key. Spark normalises NaN and -0.0 in
    grouping keys, so NaN equals NaN here. The remaining columns come from
    one of the copies."""
    return df.dropDuplicates(list(keys))


def bronze(topic: DataFrame, clock=None, epoch_unit: str = "auto", dedupe_records: bool = True):
    """Bronze rows of topic records: decoded, timed, complete and stamped.

    With ``dedupe_records`` landed copies of a record count once.
    """
    if dedupe_records:
        topic = distinct_records(topic.select(*RECORD_KEY, "value"))
    rows = require_fields(decode_records(topic, epoch_unit))
    return stamp_ingest(rows.select("timestamp", "price", "volume", "event_time"), clock)


def silver(bronze_rows: DataFrame, finite_only: bool = False) -> DataFrame:
    """Silver rows: valid bronze ticks, one row per distinct tick key."""
    return dedupe(valid_ticks(bronze_rows, finite_only))


def silver_from_topic(topic: DataFrame, clock=None, finite_only: bool = False) -> DataFrame:
    """Silver rows straight from topic records, in one shuffle.

    Landed copies of a record carry identical ticks, so the tick-key
    de-duplication subsumes the record de-duplication bronze would do.
    """
    rows = valid_ticks(require_fields(decode_records(topic, keep=[])), finite_only)
    return dedupe(stamp_ingest(rows, clock))
