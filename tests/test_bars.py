"""Bars, late drops and readmitted records, against plain Python over the same tables."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import bruteforce
import pytest
from pyspark.sql import functions as F

from tickstream.operators import bars as ops
from tickstream.operators.quality import quarantine
from tickstream.plans import bars, feed, history, monitoring
from tickstream.plans.layers import readmit
from tickstream.schema import TICK_KEY, TOPIC_RECORD
from tickstream.sources.catalog import HISTORY_LINES, load, topic_archive
from tickstream.sources.history import read_lines
from tickstream.sources.tables import Layout, read_table, replace_batch


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _complete(spark, folder):
    """(partition, offset, arrival, timestamp, price, volume, event time) of complete records."""
    rows = topic_archive(spark, folder).select("partition", "offset", F.unix_micros("timestamp").alias("t"), "value")
    found = {}
    for r in rows.collect():
        text, price, volume = bruteforce.decode(r.value)
        at = bruteforce.event_time(text)
        if None not in (price, volume, at):
            found[r.partition, r.offset] = (r.t, text, price, volume, at)
    return [(*key, *values) for key, values in found.items()]


def _micros(at: datetime) -> int:
    return (at - bruteforce.EPOCH) // timedelta(microseconds=1)


def _valid(price, volume):
    return not price <= 0 and not volume < 0


def test_live_bars_match_plain_python(spark, folder):
    first = {}
    for partition, offset, arrived, text, price, volume, at in _complete(spark, folder):
        if _valid(price, volume) and math.isfinite(price) and math.isfinite(volume):
            key, arrival = (text, price, volume, _micros(at)), (arrived, partition, offset)
            first[key] = min(arrival, first.get(key, arrival))
    minutes = defaultdict(list)
    for (_, price, volume, at), arrival in first.items():
        minutes[at // 60_000_000 * 60_000].append((at, arrival, price, volume))
    got = {r.open_time: r for r in bars.live_bar_export(spark, folder).collect()}
    assert got.keys() == minutes.keys()
    for start, found in minutes.items():
        found.sort()
        prices = [x[2] for x in found]
        bar = got[start]
        assert (bar.open, bar.high, bar.low, bar.close) == (prices[0], max(prices), min(prices), prices[-1])
        assert bar.trades == len(found) and bar.volume == pytest.approx(sum(x[3] for x in found))


def test_exported_bars_load_as_history(spark, sf0001, tmp_path):
    made = bars.live_bar_export(spark, sf0001)
    ops.export_bars(made, str(tmp_path / "bars"))
    lines = read_lines(spark, f"{tmp_path}/bars/*.csv")
    typed = history.timed_rows(lines).select(F.unix_millis("event_time"), "price", "volume")
    want = made.select("open_time", "close", "volume")
    assert typed.count() == want.count() and typed.exceptAll(want).count() == 0


def test_minute_archive_and_statistics_match_plain_python(spark, folder):
    lines = load(spark, folder, HISTORY_LINES)
    minutes = defaultdict(list)
    for r in history.timed_rows(lines, epoch_unit="auto_us").select(
        "file_id", "line_no", "price", "volume", F.unix_micros("event_time").alias("at")
    ).collect():
        if r.at is not None and math.isfinite(r.price) and math.isfinite(r.volume) and _valid(r.price, r.volume):
            minutes[r.at // 60_000_000].append((r.file_id, r.line_no, r.price, r.volume))
    archive = bars.history_minute_archive(spark, folder)
    got = {tuple(r) for r in archive.withColumn("minute_start", F.unix_micros("minute_start")).collect()}
    assert got == {
        (
            minute * 60_000_000, *max(rows)[2:], len(rows), len({x[0] for x in rows}),
            len({x[2] for x in rows}) > 1 or len({x[3] for x in rows}) > 1,
        )
        for minute, rows in minutes.items()
    }
    prices = {minute: max(rows)[2] for minute, rows in minutes.items()}
    changes = {m: p / prices[m - 1] - 1 for m, p in prices.items() if m - 1 in prices}
    found = ops.trailing_statistics(archive).withColumn("minute", F.unix_micros("minute_start") / 60_000_000).collect()
    assert len(found) == len(prices)
    for r in found[:: max(1, len(found) // 200)]:
        day = range(int(r.minute) - 1439, int(r.minute) + 1)
        own = [changes[m] for m in day if m in changes]
        assert r.change == changes.get(int(r.minute))
        assert r.moving_average == pytest.approx(statistics.fmean(prices[m] for m in day if m in prices))
        assert r.volatility == (pytest.approx(statistics.stdev(own), rel=1e-6, abs=1e-12) if len(own) > 1 else None)


def test_microsecond_times_are_read_on_request(spark):
    lines = spark.createDataFrame([(1, 1, "timestamp,price,volume"), (1, 2, "1700000000123456,1,1")], "file_id long, line_no long, line string")
    (row,) = history.timed_rows(lines, epoch_unit="auto_us").select(F.unix_micros("event_time")).collect()
    assert row[0] == 1_700_000_000_123_456
    assert history.timed_rows(lines).first().event_time is None


def test_late_drops_match_plain_python(spark, folder):
    span = 3 * 3600 * 1_000_000
    batches = defaultdict(list)
    for partition, offset, arrived, _, price, volume, at in _complete(spark, folder):
        batches[arrived // span * span].append((partition, offset, _micros(at), _valid(price, volume)))
    want, newest = set(), []
    for start in sorted(batches):
        seen = max((x for x in newest[:-1] if x is not None), default=0)
        limit = max(0, seen // 1000 * 1000 - 600_000_000)
        want |= {(p, o, start, at, limit) for p, o, at, valid in batches[start] if valid and at <= limit}
        newest.append(max((at for _, _, at, valid in batches[start] if valid), default=None))
    got = monitoring.silver_stream_late_drops(spark, folder)
    times = {c: F.unix_micros(c) for c in ("batch_start", "event_time", "late_limit")}
    assert {tuple(r) for r in got.withColumns(times).collect()} == want


def _feed(spark, payloads):
    rows = [(None, p.encode(), "ticks", 0, i, datetime(2024, 3, 4), 1) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_readmitted_records_leave_the_dead_letters_once(spark, tmp_path):
    # Payloads made up for this test.
    payloads = [
        '{"timestamp":"1700000000","price":1,"volume":1}',
        '{"timestamp":"1700000000","Price":2.5,"volume":1}',
        '{"TIMESTAMP":1700000000,"price":" 3e0 ","volume":"4"}',
        '{"timestamp":1700000000123456,"price":1,"volume":1}',
        '{"x":{"Price":7},"timestamp":"1700000000","volume":1}',
        '{"timestamp":"1700000000","price":null,"Price":5,"volume":1}',
        '{"timestamp":"1700000000","price":"NaN","volume":1}',
        '{"timestamp":"1700000000","PRICE":NaN,"volume":1}',
        '{"timestamp":"1700000000","Price":-1,"volume":1}',
        '{"timestamp":"1700000000","Price":1,"volume":1',
    ]
    layout = Layout(str(tmp_path))
    replace_batch(quarantine(_feed(spark, payloads)), layout.table("dead_letters"))
    letters = read_table(spark, layout.table("dead_letters"))
    schema, before = letters.schema, letters.collect()
    got = {r.offset: (r.reason, r.timestamp, r.price, r.volume) for r in readmit(spark, layout).collect()}
    assert math.isnan(got.pop(7)[2])
    assert got == {
        1: ("no_price", "1700000000", 2.5, 1.0),
        2: ("no_price", "1700000000", 3.0, 4.0),
        3: ("no_event_time", "1700000000123456", 1.0, 1.0),
    }
    assert sorted(r.offset for r in read_table(spark, layout.table("dead_letters")).collect()) == [4, 5, 6, 8, 9]
    # As if the first run had stopped before it shortened the dead letters.
    replace_batch(spark.createDataFrame(before, schema), layout.table("dead_letters"))
    readmit(spark, layout)
    assert readmit(spark, layout).count() == 0
    assert sorted(r.offset for r in read_table(spark, layout.table("bronze")).collect()) == [1, 2, 3, 7]


def test_readmitted_records_were_not_valid_before(spark, folder):
    got = monitoring.deadletter_reprocess(spark, folder)
    assert got.join(feed.valid_ticks(spark, folder), ["partition", "offset"]).count() == 0
    assert got.count() == got.select("partition", "offset").distinct().count()


def test_repaired_ticks_reach_gold_once(spark, folder):
    def keys(df):
        # NaN is not equal to itself in Python, so values are compared as text.
        return {tuple(map(str, r)): r for r in df.select(TICK_KEY).collect()}

    valid = keys(feed.valid_ticks(spark, folder))
    both = keys(monitoring.deadletter_reprocess(spark, folder)) | valid
    minutes = defaultdict(list)
    for key, r in both.items():
        minutes[r.event_time.replace(second=0, microsecond=0)].append((r.price, r.volume, key not in valid))
    found = {r.window_start: r for r in monitoring.deadletter_to_gold(spark, folder).collect()}
    assert found.keys() == minutes.keys()
    assert sum(r.readmitted for r in found.values()) > 0
    for start, own in minutes.items():
        prices, volumes, gained = zip(*own)
        wanted = (sum(prices) / len(prices), sum(volumes), sum(gained))
        assert tuple(found[start])[1:] == pytest.approx(wanted, nan_ok=True)
