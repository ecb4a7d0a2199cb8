import itertools
import math
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from sqlcheck import same_rows
from tickstream.operators import monitoring as ops
from tickstream.plans import feed, monitoring
from tickstream.sources.catalog import table_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query, sql, tables",
    [
        (monitoring.consumer_lag, monitoring.CONSUMER_LAG_SQL, ["tick_messages", "stream_progress"]),
        (monitoring.commit_lag_history, monitoring.COMMIT_LAG_SQL, ["tick_messages", "stream_progress"]),
        (monitoring.batch_progress_report, monitoring.BATCH_PROGRESS_SQL, ["stream_progress"]),
        (monitoring.ingest_throughput, monitoring.INGEST_THROUGHPUT_SQL, ["tick_messages"]),
        (monitoring.duplicate_delivery_report, monitoring.DUPLICATE_DELIVERY_SQL, ["tick_messages"]),
    ],
)
def test_matches_expected_sql(spark, data_dir, folder, query, sql, tables):
    path = f"{data_dir}/{folder}"
    only_spark, only_sql = same_rows(query(spark, path), path, sql, tables)
    assert not only_spark and not only_sql


def _valid_records(path):
    table = pq.read_table(table_path(path, "tick_messages"), columns=["partition", "offset", "value", "timestamp"])
    recs = {(r["partition"], r["offset"]): r for r in table.to_pylist()}
    out = []
    for k, r in recs.items():
        ts, p, v = bf.decode(r["value"])
        et = bf.event_time(ts)
        if p is None or v is None or et is None:
            continue
        if (p > 0 or math.isnan(p)) and (v >= 0 or math.isnan(v)):
            out.append((k, et, r["timestamp"]))
    return recs, out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_arrivals_match_bruteforce(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    _, valid = _valid_records(path)
    valid.sort(key=lambda x: x[2])
    want, high = {}, None
    for _, group in itertools.groupby(valid, key=lambda x: x[2]):
        group = list(group)
        if high is not None:
            for k, et, _ in group:
                if et <= high - timedelta(minutes=10):
                    want[k] = (high - et).total_seconds()
        top = max(x[1] for x in group)
        high = top if high is None else max(high, top)
    got = {(r.partition, r.offset): r.lateness_seconds for r in monitoring.late_arrival_audit(spark, path).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_late_arrival_ties_never_see_each_other(spark):
    # Three records arriving at the same instant, one far ahead in event time.
    rows = [(0, i, f"2024-01-01 00:0{i}:00", "2024-01-01 01:00:00") for i in range(3)]
    rows[0] = (0, 0, "2024-01-01 03:00:00", "2024-01-01 01:00:00")
    rows.append((0, 3, "2024-01-01 00:00:00", "2024-01-01 01:00:01"))
    df = spark.createDataFrame(rows, "partition int, offset bigint, e string, a string").select(
        "partition", "offset", F.to_timestamp("e").alias("event_time"), F.to_timestamp("a").alias("arrived"))
    got = {r.offset: r.lateness_seconds for r in ops.late_arrivals(df).collect()}
    assert got == {3: 3 * 3600.0}


def test_quality_counts_laws(spark, sf001):
    counts = monitoring.window_quality_counts(spark, sf001)
    totals = counts.agg(*[F.sum(c).alias(c) for c in ["records", "incomplete", "invalid", "duplicates", "kept"]]).collect()[0]
    assert totals.kept == feed.silver_transform(spark, sf001).count()
    assert totals.records == totals.incomplete + totals.invalid + totals.duplicates + totals.kept
    assert counts.where("incomplete < 0 or invalid < 0 or duplicates < 0 or kept < 0").count() == 0


def test_quarantine_laws(spark, odd):
    q = monitoring.bronze_quarantine(spark, odd)
    by = dict(q.groupBy("reason").count().collect())
    records = feed.ingest_stamp(spark, odd).count()
    first_four = sum(by.get(r, 0) for r in ["not_json", "no_price", "no_volume", "no_event_time"])
    assert records == feed.required_fields(spark, odd).count() + first_four
    assert records == feed.valid_ticks(spark, odd).count() + sum(by.values())
    assert q.count() == q.dropDuplicates(["partition", "offset"]).count()


def test_delay_percentiles_within_rank_bounds(spark, sf001):
    recs, valid = _valid_records(sf001)
    table = pq.read_table(table_path(sf001, "tick_messages"), columns=["partition", "offset", "value", "timestamp"])
    delays = {}
    for k, r in recs.items():
        ts, p, v = bf.decode(r["value"])
        et = bf.event_time(ts)
        if p is None or v is None or et is None:
            continue
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        delays.setdefault(hour, []).append((r["timestamp"] - et).total_seconds())
    del table, valid
    got = {r.hour_start: r for r in monitoring.arrival_delay_percentiles(spark, sf001).collect()}
    assert got.keys() == delays.keys()
    for hour, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[hour].records == n
        for q, val in ((0.5, got[hour].p50), (0.95, got[hour].p95), (0.99, got[hour].p99)):
            lo = max(1, math.ceil(q * n) - math.ceil(0.01 * n))
            hi = min(n, math.ceil(q * n) + math.ceil(0.01 * n))
            assert ds[lo - 1] - 1e-6 <= val <= ds[hi - 1] + 1e-6


def test_resume_starts_after_committed_batches(spark, sf001):
    pending = monitoring.bronze_resume_after_stop(spark, sf001)
    progress = spark.read.parquet(table_path(sf001, "stream_progress"))
    starts = progress.where("committed_at is not null").groupBy("partition").agg(F.max("end_offset").alias("s"))
    assert pending.join(starts, "partition").where("offset < s").count() == 0
    required = feed.required_fields(spark, sf001)
    expected = required.join(starts, "partition", "left").where("s is null or offset >= s")
    assert pending.count() == expected.count()


def test_gaps_match_bruteforce(spark, sf001):
    gold = feed.gold_direct(spark, sf001)
    starts = sorted({r.window.start for r in gold.select("window").collect()})
    want = {}
    for a, b in zip(starts, starts[1:]):
        end = a + timedelta(minutes=1)
        if b > end:
            want[end] = (b, int((b - end).total_seconds() // 60))
    got = {r.gap_start: (r.gap_end, r.missing_minutes) for r in monitoring.gold_gaps(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize(
    "query, column",
    [
        (monitoring.ingest_throughput, "minute_start"),
        (monitoring.arrival_delay_percentiles, "hour_start"),
        (monitoring.window_quality_counts, "minute_start"),
        (monitoring.gold_gaps, "gap_start"),
    ],
)
def test_buckets_are_utc_whatever_the_session_zone(spark, sf0001, query, column):
    def buckets():
        df = query(spark, sf0001)
        return sorted(r[0] for r in df.select(F.unix_micros(column)).collect())

    in_utc = buckets()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        elsewhere = buckets()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere
    step = 3_600_000_000 if column == "hour_start" else 60_000_000
    assert all(us % step == 0 for us in in_utc)


def _is_object(value):
    import json

    if value is None:
        return False
    try:
        return isinstance(json.loads(bytes(value).decode("utf-8", errors="replace")), dict)
    except ValueError:
        return False


def _classify(path):
    """Per record: (arrival, reason or None, tick key if valid)."""
    table = pq.read_table(table_path(path, "tick_messages"), columns=["partition", "offset", "value", "timestamp"])
    out = {}
    for r in table.to_pylist():
        key = (r["partition"], r["offset"])
        ts, p, v = bf.decode(r["value"])
        et = bf.event_time(ts)
        if not _is_object(r["value"]):
            reason = "not_json"
        elif p is None:
            reason = "no_price"
        elif v is None:
            reason = "no_volume"
        elif et is None:
            reason = "no_event_time"
        elif not (p > 0 or math.isnan(p)):
            reason = "bad_price"
        elif v < 0:
            reason = "bad_volume"
        else:
            reason = None
        tick = None if reason else (ts, "nan" if math.isnan(p) else p, "nan" if math.isnan(v) else v, et)
        out[key] = (r["timestamp"].replace(tzinfo=None), reason, tick)
    return out


def test_quarantine_reasons_match_bruteforce(spark, odd):
    want = {k: reason for k, (_, reason, _) in _classify(odd).items() if reason}
    got = {(r.partition, r.offset): r.reason for r in monitoring.bronze_quarantine(spark, odd).collect()}
    assert got == want


def test_quality_counts_match_bruteforce(spark, odd):
    recs = _classify(odd)
    first = {}
    for key, (arrived, reason, tick) in sorted(recs.items(), key=lambda kv: (kv[1][0], kv[0])):
        if tick is not None:
            first.setdefault(tick, key)
    want = {}
    for key, (arrived, reason, tick) in recs.items():
        minute = arrived.replace(second=0, microsecond=0)
        row = want.setdefault(minute, [0, 0, 0, 0, 0])
        row[0] += 1
        if reason in ("not_json", "no_price", "no_volume", "no_event_time"):
            row[1] += 1
        elif reason:
            row[2] += 1
        elif first[tick] != key:
            row[3] += 1
        else:
            row[4] += 1
    got = {r.minute_start: [r.records, r.incomplete, r.invalid, r.duplicates, r.kept]
           for r in monitoring.window_quality_counts(spark, odd).collect()}
    assert got == want


def test_burst_minute_shows_in_every_partition(spark, sf001):
    rows = monitoring.ingest_throughput(spark, sf001)
    per_minute = rows.groupBy("minute_start").agg(F.sum("records").alias("n"), F.count("*").alias("parts"))
    burst = per_minute.orderBy(F.col("n").desc()).first()
    partitions = rows.select("partition").distinct().count()
    assert burst.parts == partitions
    assert rows.agg(F.sum("records")).collect()[0][0] == feed.ingest_stamp(spark, sf001).count()


def test_batch_records_sum_to_last_end_offsets(spark, sf001):
    report = monitoring.batch_progress_report(spark, sf001)
    progress = spark.read.parquet(table_path(sf001, "stream_progress"))
    last_ends = progress.groupBy("partition").agg(F.max("end_offset").alias("e")).agg(F.sum("e")).collect()[0][0]
    assert report.agg(F.sum("input_records")).collect()[0][0] == last_ends
    assert report.count() == progress.select("batch_id").distinct().count()


@pytest.mark.parametrize("find", [ops.late_arrivals, ops.stream_late_drops])
def test_late_records_are_found_with_one_pass_over_the_records(spark, find):
    passed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def price(i):
        passed.add(1)
        return float(i + 1)

    # Every fourth record is a day old on arrival.
    hours = F.expr("make_interval(0, 0, 0, 0, cast(id as int))")
    arrived = F.timestamp_seconds(F.lit(1_700_000_000)) + hours
    late = F.when(F.col("id") % 4 == 3, F.expr("interval 24 hours")).otherwise(F.expr("interval 0 hours"))
    records = spark.range(0, 40, 1, 4).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), (arrived - late).alias("event_time"),
        arrived.alias("arrived"), price.asNondeterministic()("id").alias("price"), F.lit(1.0).alias("volume"),
    ).where("price > 0")
    found = {r.offset for r in find(records).collect()}
    assert found and all(offset % 4 == 3 for offset in found)
    assert passed.value == 40
