"""Data-quality operators: dead-letter reasons and per-minute drop counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.event_time import event_time
from tickstream.functions.fence import evaluate_once
from tickstream.functions.json import lenient_token, payload_text, token_text
from tickstream.functions.time import utc_floor
from tickstream.operators.history import to_double
from tickstream.operators.ticks import complete, decode_records, distinct_records, is_valid, require_fields, valid_ticks
from tickstream.schema import RECORD_KEY, TICK_KEY
from tickstream.session import scratch_path

REASONS = ["not_json", "no_price", "no_volume", "no_event_time", "bad_price", "bad_volume"]


def rejection_reason() -> F.Column:
    """First rule a decoded record breaks, in layer order, or null if none.

    Expects the columns of :func:`decode_records` plus a boolean
    ``is_object`` column.
    """
    return (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("price").isNull(), "no_price")
        .when(F.col("volume").isNull(), "no_volume")
        .when(F.col("event_time").isNull(), "no_event_time")
        .when(~(F.col("price") > 0), "bad_price")
        .when(F.col("volume") < 0, "bad_volume")
    )


def quarantine(topic: DataFrame) -> DataFrame:
    """Records the bronze and silver rules reject, with the raw payload and
    the first reason. Duplicates are not rejections.

    """
    records = distinct_records(topic.select(*RECORD_KEY, "value"))
    decoded = decode_records(records, keep=RECORD_KEY + ["value"], is_object="is_object")
    rejected = decoded.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return rejected.select(*RECORD_KEY, "value", "reason")


def readmissible(rejected: DataFrame) -> DataFrame:
    """Rejected records that give a valid tick when read more leniently.

    Field names may differ in case, prices and volumes may be decimal text in
    quotes, and times may be epoch microseconds. A value that the strict
    rules could read stays as it was.
    """
    objects = rejected.where("reason <> 'not_json'")
    strict = decode_records(objects, keep=[*RECORD_KEY, "value", "reason"])
    texts = evaluate_once(
        strict.withColumn("_text", payload_text(F.col("value"))),
        [*RECORD_KEY, "reason", "timestamp", "price", "volume"],
        **{f"_{field}": lenient_token(F.col("_text"), field) for field in ("timestamp", "price", "volume")},
    )

    def number(field: str) -> F.Column:
        token = F.col(f"_{field}")
        text = token_text(token)
        # In quotes, only decimal text counts as a number, not NaN or Infinity.
        usable = ~token.startswith('"') | text.rlike(r"^[\s0-9.eE+-]+$")
        return F.coalesce(F.col(field), F.when(usable, to_double(text)))

    time = F.coalesce("timestamp", token_text(F.col("_timestamp")))
    read = evaluate_once(
        texts,
        [*RECORD_KEY, "reason"],
        timestamp=time,
        price=number("price"),
        volume=number("volume"),
        event_time=event_time(time, "auto_us"),
    )
    return valid_ticks(require_fields(read))


def quality_by_arrival_minute(topic: DataFrame) -> DataFrame:
    """Per minute of broker arrival: records, incomplete, invalid, duplicates
    and kept.

    A duplicate is a valid record whose tick key equals that of a valid
    record earlier by (arrival, partition, offset). Rather than ranking the
    copies of each tick (a window per key, which one hot tick would pile into
    a single task), the first copy of each tick is found with a ``min``
    aggregate, which Spark combines before the shuffle; duplicates in a
    minute are then the minute's valid records less the first copies that
    arrived in it.
    """
    per_record = decode_ticks_with_arrival(topic).withColumn("minute_start", utc_floor("arrived", "minute"))
    per_record = per_record.withColumn("is_complete", complete(per_record)).withColumn(
        "is_valid", F.col("is_complete") & F.coalesce(is_valid(), F.lit(False))
    )
    # Both counts below read the narrow per-record rows; writing them once,
    # compressed, to the checkpoint folder saves decoding and shuffling the
    # feed twice and cuts the lineage.
    spark = topic.sparkSession
    path = scratch_path(spark, "record-quality")
    per_record.write.parquet(path)
    per_record = spark.read.parquet(path)
    counts = per_record.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("is_complete")).alias("incomplete"),
        F.count_if(F.col("is_complete") & ~F.col("is_valid")).alias("invalid"),
        F.count_if(F.col("is_valid")).alias("valid"),
    )
    firsts = (
        per_record.where("is_valid")
        .groupBy(*TICK_KEY)
        .agg(F.min(F.struct("arrived", "partition", "offset")).alias("first"))
        .groupBy(utc_floor(F.col("first.arrived"), "minute").alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("kept"))
    )
    return (
        counts.join(firsts, "minute_start", "left")
        .withColumn("kept", F.coalesce("kept", F.lit(0)).cast("long"))
        .select(
            "minute_start",
            "records",
            "incomplete",
            "invalid",
            (F.col("valid") - F.col("kept")).alias("duplicates"),
            "kept",
        )
    )


def decode_ticks_with_arrival(topic: DataFrame) -> DataFrame:
    """Decoded ticks, one for each record, with record key and broker arrival time ``arrived``."""
    records = topic.select(*RECORD_KEY, F.col("timestamp").alias("arrived"), "value")
    return decode_records(distinct_records(records), keep=RECORD_KEY + ["arrived"])
