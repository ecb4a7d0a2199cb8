"""Feed monitoring: lag, throughput, delays, micro-batch progress, re-sends,
late arrivals and gaps.

All of these run over the topic archive and the bronze query's offsets log.
Aggregations are written so that Spark combines rows before every shuffle;
nothing is ranked or ordered over the whole feed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.time import utc_floor
from tickstream.operators.ticks import is_valid
from tickstream.schema import RECORD_KEY
from tickstream.session import scratch_path


def committed_offsets(progress: DataFrame) -> DataFrame:
    """Per partition of the offsets log: the offset after the last committed
    batch (``committed_offset``, 0 if none committed) and the last commit."""
    committed = F.col("committed_at").isNotNull()
    return progress.groupBy("partition").agg(
        F.coalesce(F.max(F.when(committed, F.col("end_offset"))), F.lit(0)).cast("long").alias(
            "committed_offset"
        ),
        F.max("committed_at").alias("last_commit_at"),
    )


def consumer_lag(topic: DataFrame, progress: DataFrame) -> DataFrame:
    """Per topic partition: log end, committed offset, lag and last commit.

    Offsets are gapless, so the log end is the largest offset plus one; a
    record landed twice does not change it. Partitions known only to the
    log are left out.
    """
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    return (
        ends.join(committed_offsets(progress), "partition", "left")
        .withColumn("committed_offset", F.coalesce("committed_offset", F.lit(0)).cast("long"))
        .select(
            "partition",
            "log_end_offset",
            "committed_offset",
            (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
            "last_commit_at",
        )
    )


def throughput(topic: DataFrame, unit: str = "minute") -> DataFrame:
    """Records and payload bytes per partition and arrival minute.

    Records are distinct (partition, offset). The payload length is taken
    before the de-duplication shuffle, so payload bytes never move.
    """
    recs = topic.select(
        *RECORD_KEY,
        utc_floor("timestamp", unit).alias("minute_start"),
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"),
    ).dropDuplicates(RECORD_KEY)
    return recs.groupBy("partition", "minute_start").agg(
        F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("payload_bytes")
    )


def arrival_delays(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per arrival hour: exact record count and approximate delay quantiles.

    ``records`` holds distinct records with ``arrived`` and ``event_time``.
    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    burst hour is summarised partially on every executor; with the default
    accuracy a reported rank is within n/10000 of the exact one.
    """
    delay = (F.unix_micros("arrived") - F.unix_micros("event_time")) / F.lit(1e6)
    q = F.percentile_approx(delay, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return (
        records.groupBy(utc_floor("arrived", "hour").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "hour_start",
            "records",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def batch_progress(progress: DataFrame) -> DataFrame:
    """One row per micro-batch of the offsets log.

    ``committed_at`` is null when any partition row of the batch lacks it.
    """
    return progress.groupBy("batch_id").agg(
        F.max("planned_at").alias("planned_at"),
        F.when(F.count("committed_at") == F.count(F.lit(1)), F.max("committed_at")).alias(
            "committed_at"
        ),
        F.sum(F.col("end_offset") - F.col("start_offset")).cast("long").alias("input_records"),
        F.count_if(F.col("end_offset") > F.col("start_offset")).alias("partitions_with_data"),
    )


def repeated_payloads(topic: DataFrame) -> DataFrame:
    """Payloads whose exact bytes occur in two or more distinct records.

    Three aggregations, each combined before its shuffle: landed copies
    collapse per record, records are counted per payload and partition, and
    those counts are summed per payload. Even a payload repeated across a
    third of the feed, in every partition, is combined on each executor
    rather than in one task, and no set of partitions is ever collected.
    """
    recs = (
        topic.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
        .select(*RECORD_KEY, "value", "timestamp")
        .dropDuplicates(RECORD_KEY)
    )
    per_partition = recs.groupBy("value", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    return (
        per_partition.groupBy("value")
        .agg(
            F.sum("n").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("partitions"),
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def resume_point(topic: DataFrame, progress: DataFrame) -> DataFrame:
    """Topic records a stopped query still has to ingest.

    Per partition, ingestion resumes at the end offset of the last committed
    batch; a planned but uncommitted batch starts there too, so it is
    re-run with its recorded offsets. Partitions absent from the log start
    at 0. The per-partition table is small but grows with the number of
    topic partitions, so it is joined without a hint: adaptive execution
    broadcasts it when its measured size allows.
    """
    starts = committed_offsets(progress).select("partition", "committed_offset")
    return (
        topic.join(starts, "partition", "left")
        .where(F.col("offset") >= F.coalesce(F.col("committed_offset"), F.lit(0)))
        .drop("committed_offset")
    )


def _running_max(rows: DataFrame, value: str, order: str, block: Column) -> DataFrame:
    """``rows`` with the greatest ``value`` of their partition up to and with their ``order``.

    Ordered block by block, so that no task gets a whole partition; a table
    of one row per block carries the maximum on.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "running-max")
    rows.withColumn("block", block).write.parquet(path)
    rows = spark.read.parquet(path)
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("partition", "block").agg(F.max(value).alias("greatest"))
    carried = blocks.select("partition", "block", F.max("greatest").over(earlier).alias("carried"))
    within = Window.partitionBy("partition", "block").orderBy(order)
    found = rows.withColumn("here", F.max(value).over(within)).join(carried, ["partition", "block"])
    return found.withColumn(value, F.greatest("here", "carried")).drop("here", "carried", "block")


def commit_lag(topic: DataFrame, progress: DataFrame) -> DataFrame:
    """Per committed micro-batch: how long its records had waited at the
    broker, and how many more were waiting when it was committed.

    A batch's records lie between offsets, so this is a range join. Offsets are
    cut into stretches as long as the average batch's, and the join runs on
    these. For the log's end at a commit, records are first reduced to one row
    per partition and time between commits, and only these are put in order.
    """
    records = topic.select(*RECORD_KEY, F.col("timestamp").alias("arrived")).distinct()
    commits = (
        progress.groupBy("batch_id")
        .agg(F.max("committed_at").alias("committed_at"), F.count_if(F.col("committed_at").isNull()).alias("open"))
        .where("open = 0")
        .drop("open")
    )
    ranges = progress.where("end_offset > start_offset").drop("planned_at", "committed_at").join(commits, "batch_id")
    average = ranges.agg(F.avg(F.col("end_offset") - F.col("start_offset"))).first()[0]
    stretch = F.lit(max(1, int(average or 1)))

    def stretch_of(offset: Column) -> Column:
        return F.floor(offset / stretch)

    touched = F.sequence(stretch_of(F.col("start_offset")), stretch_of(F.col("end_offset") - 1))
    wait = (F.unix_micros("committed_at") - F.unix_micros("arrived")) / F.lit(1e6)
    waits = (
        records.withColumn("stretch", stretch_of(F.col("offset")))
        .join(ranges.withColumn("stretch", F.explode(touched)), ["partition", "stretch"])
        .where("offset >= start_offset and offset < end_offset")
        .groupBy("batch_id")
        .agg(F.count("*").alias("records"), F.avg(wait).alias("mean_wait"), F.max(wait).alias("max_wait"))
    )

    # As many rows as the log has: one for each batch and partition.
    states = commits.crossJoin(topic.select("partition").distinct())
    minute = utc_floor(F.col("arrived"), "minute")
    times = commits.groupBy(utc_floor("committed_at", "minute").alias("minute")).agg(F.collect_set("committed_at").alias("times"))
    counted_from = F.coalesce(
        F.array_min(F.filter("times", lambda t: t >= F.col("arrived"))), F.col("minute") + F.expr("INTERVAL 1 MINUTE")
    )
    log_ends = (
        records.withColumn("minute", minute)
        .join(times, "minute", "left")
        .groupBy("partition", counted_from.alias("committed_at"))
        .agg((F.max("offset") + 1).alias("log_end"))
    )
    ends = _running_max(
        log_ends.unionByName(states, allowMissingColumns=True), "log_end", "committed_at", utc_floor("committed_at", "day")
    )
    done = progress.where("committed_at is not null").select("partition", "batch_id", F.col("end_offset").alias("committed"))
    committed = _running_max(
        done.unionByName(states.withColumn("state", F.lit(True)), allowMissingColumns=True),
        "committed",
        "batch_id",
        F.floor(F.col("batch_id") / 10_000),
    )
    waiting = F.coalesce("log_end", F.lit(0)) - F.coalesce("committed", F.lit(0))
    lags = (
        ends.where("batch_id is not null")
        .join(committed.where("state").select("partition", "batch_id", "committed"), ["partition", "batch_id"])
        .groupBy("batch_id")
        .agg(F.sum(F.greatest(waiting, F.lit(0))).alias("lag"))
    )
    return (
        commits.join(waits, "batch_id", "left")
        .join(lags, "batch_id", "left")
        .fillna(0, ["records", "lag"])
        .select("batch_id", "committed_at", "records", "mean_wait", "max_wait", "lag")
    )


def _computed_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the checkpoint folder, for a job that reads them more than once."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stream_late_drops(records: DataFrame, interval: str = "3 hours", lateness: str = "10 minutes") -> DataFrame:
    """Valid records that the streaming silver job drops as late.

    ``records`` are complete, with ``arrived``. The stream takes them in one
    micro-batch per ``interval`` of arrival. A micro-batch's watermark comes
    from the valid ticks up to the one before the last: their newest event
    time, in whole milliseconds, less ``lateness``, and never before 1970.
    """
    rows = _computed_once(
        records.select(
            *RECORD_KEY, "event_time", is_valid().alias("valid"), F.window("arrived", interval)["start"].alias("batch_start")
        ),
        "arrival-batches",
    )
    newest = rows.groupBy("batch_start").agg(F.max(F.when(F.col("valid"), F.col("event_time"))).alias("newest"))
    # One row per interval: the calendar bounds it, not the feed.
    before_last = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -2)
    seen = F.date_trunc("millisecond", F.max("newest").over(before_last))
    epoch = F.timestamp_micros(F.lit(0))
    limits = newest.select(
        "batch_start", F.coalesce(F.greatest(seen - F.expr(f"INTERVAL {lateness}"), epoch), epoch).alias("late_limit")
    )
    late = rows.where("valid").join(limits, "batch_start").where(F.col("event_time") <= F.col("late_limit"))
    return late.select(*RECORD_KEY, "batch_start", "event_time", "late_limit").distinct()


def gold_gaps(gold: DataFrame) -> DataFrame:
    """Stretches without a window between consecutive gold windows.

    Windows are paired with their successor day by day (a day holds at most
    1,440 one-minute windows, so no task grows with the feed); the last
    window of each day is paired with the first of the next non-empty day
    through a one-row-per-day table.
    """
    w = gold.select(
        F.col("window.start").alias("start"),
        F.col("window.end").alias("end"),
        utc_floor(F.col("window.start"), "day").alias("day"),
    ).dropDuplicates(["start", "end"])
    in_day = w.withColumn("next_start", F.lead("start").over(Window.partitionBy("day").orderBy("start")))
    days = w.groupBy("day").agg(F.min("start").alias("first_start"))
    days = days.withColumn("next_day_start", F.lead("first_start").over(Window.orderBy("day")))
    paired = in_day.join(days.select("day", "next_day_start"), "day").withColumn(
        "next_start", F.coalesce("next_start", "next_day_start")
    )
    return paired.where(F.col("next_start") > F.col("end")).select(
        F.col("end").alias("gap_start"),
        F.col("next_start").alias("gap_end"),
        F.floor(
            (F.unix_micros("next_start") - F.unix_micros("end")) / F.lit(60_000_000)
        ).cast("long").alias("missing_minutes"),
    )


def late_arrivals(valid: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Valid records that arrive behind the feed's high-water mark by more
    than ``lateness``.

    A record's high-water mark is the largest event time among records with a
    strictly earlier arrival: a prefix maximum over arrival order, computed
    as a distributed scan. Records are range-partitioned by arrival (equal
    arrivals share a partition, partition ids ascend with arrival) and
    written, narrow and compressed, to the checkpoint folder, which cuts the
    lineage and fixes the partitioning for the two reads below.
    Within each range partition a window with the frame ``RANGE BETWEEN
    UNBOUNDED PRECEDING AND 1 PRECEDING`` on arrival microseconds gives the
    largest event time strictly earlier; the largest event time of all
    earlier partitions comes from a table of one row per partition.
    """
    times = valid.select(
        "partition",
        "offset",
        F.unix_micros("event_time").alias("e_us"),
        F.unix_micros("arrived").alias("a_us"),
    )
    # Range partitioning reads its input twice, first for a sample of the arrivals.
    ranges = _computed_once(times, "arrivals").repartitionByRange("a_us")
    ordered = _computed_once(ranges.withColumn("pid", F.spark_partition_id()), "arrival-order")
    # One row per range partition.
    carry = (
        ordered.groupBy("pid")
        .agg(F.max("e_us").alias("part_max"))
        .withColumn(
            "carry",
            F.max("part_max").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("pid", "carry")
    )
    earlier = Window.partitionBy("pid").orderBy("a_us").rangeBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("local_hw", F.max("e_us").over(earlier))
    out = local.join(carry, "pid", "left").withColumn(
        "hw_us", F.greatest("local_hw", "carry")
    )
    out = out.where(
        F.col("hw_us").isNotNull()
        & (F.timestamp_micros("e_us") <= F.timestamp_micros("hw_us") - F.expr(f"INTERVAL {lateness}"))
    )
    return out.select(
        "partition",
        "offset",
        F.timestamp_micros("e_us").alias("event_time"),
        F.timestamp_micros("a_us").alias("arrived"),
        F.timestamp_micros("hw_us").alias("high_water"),
        ((F.col("hw_us") - F.col("e_us")) / F.lit(1e6)).alias("lateness_seconds"),
    )
