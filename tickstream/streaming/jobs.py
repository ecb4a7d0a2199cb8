"""Structured Streaming jobs of the tick layers.

* bronze: topic (Kafka, or a landed archive read as a file stream) to the
  bronze table, appending each micro-batch;
* silver: bronze table to silver table, with a 10-minute event-time
  watermark that drops late ticks and bounds the de-duplication state;
* gold: silver table to a gold snapshot, a complete-mode window aggregate
  whose every micro-batch replaces the table;
* replay: bar files to topic messages.

Each job keeps its own checkpoint, so a restart resumes from saved offsets
and state without losing or repeating rows. Triggers are mappings for
``DataStreamWriter.trigger``: ``{"processingTime": "10 seconds"}`` (the
default) for a continuous job, ``{"availableNow": True}`` for a bounded run
that processes all available input and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.aggregate import summarize
from tickstream.operators.history import messages
from tickstream.operators.serve import merge_gold
from tickstream.operators.ticks import decode_records, dedupe, distinct_records, require_fields, stamp_ingest, valid_ticks
from tickstream.schema import BRONZE, RECORD_KEY, SILVER, TICK_KEY
from tickstream.sources.history import numbered_records, stream_files
from tickstream.sources.keys import store_keys, without_held
from tickstream.sources.tables import (
    Layout,
    append_stream,
    batch_exists,
    publish_batch,
    replace_stream,
    stream_table,
)

EVERY_10_SECONDS = {"processingTime": "10 seconds"}
AVAILABLE_NOW = {"availableNow": True}


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Streams that start in this block shuffle, and keep their state, in so many partitions.

    A stream copies the session's settings when it starts, so the session gets
    its own number back afterwards. A stream that resumes keeps its first one.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def start_bronze(
    topic_stream: DataFrame,
    layout: Layout,
    trigger=None,
    clock=None,
    landed_copies: bool = True,
    one_file: bool = False,
) -> StreamingQuery:
    """Start the bronze job: complete ticks of topic records appended to the bronze table.

    Every micro-batch that has such ticks becomes a numbered batch of the
    table, which later streams see whole and once, even if the job was stopped
    while writing it. An archive landed by an at-least-once sink can hold a
    record twice, also hours apart. With ``landed_copies``, records of earlier
    batches are dropped; nothing is dropped for being late and no state grows
    with the archive. A Kafka source never repeats a record and can do without.

    ``one_file`` writes a batch as a single file, so that the silver job can
    take the batches one by one. One task writes it; decoding stays parallel.
    """
    path, keys = layout.table("bronze"), layout.table("bronze_keys")

    def write_batch(records: DataFrame, batch_id: int) -> None:
        if batch_exists(records.sparkSession, path, batch_id, layout.fmt):
            return
        rows = require_fields(decode_records(distinct_records(records)))
        if landed_copies:
            rows = without_held(rows, records, keys, batch_id)
        if one_file:
            rows = rows.repartition(1)
        publish_batch(
            stamp_ingest(rows, clock),
            path,
            batch_id,
            layout.fmt,
            layout.partition_by,
            before_showing=(lambda written: store_keys(written, keys, batch_id)) if landed_copies else None,
        )

    return (
        topic_stream.select(*RECORD_KEY, "value")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", layout.checkpoint("bronze"))
        .trigger(**(trigger or EVERY_10_SECONDS))
        .start()
    )


def silver_rows(bronze_stream: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Silver rows of a bronze stream: valid ticks, each tick key once.

    The validity filter comes first so invalid rows never advance the
    watermark; ticks at or behind the watermark are dropped as late, which
    also lets Spark evict old keys from the de-duplication state.
    """
    return dedupe(valid_ticks(bronze_stream).withWatermark("event_time", lateness), TICK_KEY)


def start_silver(
    spark: SparkSession, layout: Layout, lateness: str = "10 minutes", trigger=None, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the silver job over the bronze table.

    The watermark moves between micro-batches, so what counts as late depends
    on how they are cut. With ``files_per_batch=1`` over a bronze table written
    with ``one_file``, each is one bronze batch, however far silver is behind.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    bronze = stream_table(spark, layout.table("bronze"), BRONZE, layout.fmt, **limit)
    return append_stream(
        silver_rows(bronze, lateness),
        layout.table("silver"),
        layout.checkpoint("silver"),
        layout.fmt,
        trigger or EVERY_10_SECONDS,
        layout.partition_by,
    )


def start_gold(spark: SparkSession, layout: Layout, duration: str = "1 minute", trigger=None):
    """Start the gold job: every window seen so far, open or not, rewritten
    to the gold table after each micro-batch.

    Complete mode keeps every window in state and ignores any watermark, so
    no late tick is dropped and the final table equals the batch aggregate
    of silver.
    """
    silver = stream_table(spark, layout.table("silver"), SILVER, layout.fmt)
    return replace_stream(
        summarize(silver, duration),
        layout.table("gold"),
        layout.checkpoint("gold"),
        layout.fmt,
        trigger or EVERY_10_SECONDS,
    )


def start_gold_incremental(spark: SparkSession, layout: Layout, duration: str = "1 minute",
                           lateness: str | None = None, trigger=None):
    """Start the gold job in update mode: each micro-batch emits only the
    windows it changed, with their full running values, and merges them into
    the day-partitioned gold table, so a batch rewrites only the days it
    touched rather than the whole table.

    Without ``lateness`` every window stays in state and no tick is dropped,
    so the final table equals the batch aggregate, as in complete mode. With
    it, windows older than the event-time watermark leave the state (bounded
    state) and ticks arriving for them are dropped as late.
    """
    silver = stream_table(spark, layout.table("silver"), SILVER, layout.fmt)
    if lateness:
        silver = silver.withWatermark("event_time", lateness)
    target = layout.table("gold")

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        merge_gold(batch, target, layout.fmt)

    return (
        summarize(silver, duration)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", layout.checkpoint("gold"))
        .trigger(**(trigger or EVERY_10_SECONDS))
        .start()
    )


def start_dedupe(ticks_stream: DataFrame, path: str, checkpoint: str, fmt="parquet", trigger=None):
    """Start a de-duplication stream with no lateness limit: each tick key is
    emitted once, in the first micro-batch holding it; the keys seen are
    kept in the checkpointed state."""
    return append_stream(
        dedupe(ticks_stream.select(*TICK_KEY), TICK_KEY), path, checkpoint, fmt, trigger or EVERY_10_SECONDS
    )


def start_copy(spark: SparkSession, source: str, schema, target: str, checkpoint: str, fmt="parquet",
               trigger=None):
    """Stream a table's existing rows and new appends into another table."""
    return append_stream(
        stream_table(spark, source, schema, fmt), target, checkpoint, fmt, trigger or EVERY_10_SECONDS
    )


def start_replay(
    spark: SparkSession,
    files: str,
    send: Callable[[DataFrame, int], None],
    checkpoint: str,
    files_per_batch: int = 100,
    trigger=None,
) -> StreamingQuery:
    """Start sending the ticks of bar files as topic messages; files added later follow.

    ``send`` gets the messages of some whole files (``file_id``, ``line_no``
    and ``value``, each file's in line order) and the batch's number. A replay
    that was stopped goes on after the last batch that ``send`` finished. The
    one it was in the middle of is sent again whole, so a topic may get some
    messages twice; ``publish_batch`` with the number shows each batch once.
    """

    def send_batch(lines: DataFrame, batch_id: int) -> None:
        send(messages(numbered_records(lines), few_files=True), batch_id)

    return (
        stream_files(spark, files, files_per_batch)
        .writeStream.foreachBatch(send_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a bounded (``availableNow``) query to finish; re-raise its
    failure."""
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish")
    if query.exception() is not None:
        raise query.exception()

