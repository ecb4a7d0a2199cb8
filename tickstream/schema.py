"""Schemas of the tick layers.

The wire schema is what a producer sends; bronze and silver add the derived
event time and the ingest stamp; gold is one row per event-time window.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one tick message on the wire.
WIRE = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

# Bronze and silver rows: the wire fields plus event and processing time.
BRONZE = T.StructType(
    WIRE.fields
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)
SILVER = BRONZE

# Bronze rows as the streaming job stores them: with the record they came
# from and the micro-batch that brought them.
BRONZE_RECORD = T.StructType(
    BRONZE.fields
    + [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

WINDOW = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

# Gold rows: one per non-empty event-time window.
GOLD = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_volume", T.DoubleType()),
    ]
)

# A topic record as a Kafka source delivers it, and as an archive of the
# topic stores it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The offsets log of a streaming query over the topic: one row per
# micro-batch and topic partition.
OFFSETS_LOG = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("planned_at", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

# Key of one distinct tick, as the silver layer de-duplicates it.
TICK_KEY = ["timestamp", "price", "volume", "event_time"]

# Key of one topic record.
RECORD_KEY = ["partition", "offset"]
