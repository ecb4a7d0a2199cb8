"""The daily refresh against layers rebuilt in plain Python, and runs that are stopped or repeated."""

import math
import os
from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from tickstream.plans import refresh
from tickstream.schema import TOPIC_RECORD
from tickstream.sources.catalog import table_path
from tickstream.sources.tables import Layout


def _same(a, b):
    if a is None or b is None:
        return a is b
    return a == b or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9)


def _key(tick):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in tick)


def expected_changes(records):
    """{(run date, window start): (previous and new gold values)} from a full rebuild after every day."""
    by_day = defaultdict(list)
    for r in records:
        by_day[r["timestamp"].date()].append((r["partition"], r["offset"], r["value"]))
    found, gathered, known, gold = {}, [], set(), {}
    for day in sorted(by_day):
        gathered += by_day[day]
        _, ticks, new_gold = bf.layers(gathered)
        keys = {_key(t) for t in ticks}
        for start in {k[3].replace(second=0, microsecond=0) for k in keys - known}:
            found[day, start.replace(tzinfo=None)] = (*gold.get(start, (None, None)), *new_gold[start])
        known, gold = keys, new_gold
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_match_full_rebuilds(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    columns = ["partition", "offset", "timestamp", "value"]
    want = expected_changes(pq.read_table(table_path(path, "tick_messages"), columns=columns).to_pylist())
    rows = refresh.incremental_layer_refresh(spark, path).collect()
    got = {(r.run_date, r.window_start): tuple(r[2:]) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(_same(a, b) for k in want for a, b in zip(got[k], want[k]))


def _messages(spark):
    """Made up for the test: a correction on the second day, a copy on the third, and a fourth without new ticks."""
    rows = [
        (1, "2024-01-01 12:00:00", 10), (1, "2024-01-01 12:01:00", 20),
        (2, "2024-01-01 12:00:30", 30), (2, "2024-01-02 09:00:00", 5),
        (3, "2024-01-01 12:01:00", 20), (3, "2024-01-03 09:00:00", 6),
        (4, "2024-01-01 12:00:00", 10),
    ]
    records = [
        (None, bytearray(f'{{"timestamp": "{ts}", "price": {price}, "volume": 1}}'.encode()), "ticks", 0, i, datetime(2024, 1, day, 23), 1)
        for i, (day, ts, price) in enumerate(rows)
    ]
    return spark.createDataFrame(records, TOPIC_RECORD)


def _files(base):
    return {os.path.join(d, f) for d, _, names in os.walk(base) for f in names if "_unfinished" not in d}


def _gold(spark, layout):
    return {r.window.start: (r.avg_price, r.total_volume) for r in refresh._read(spark, layout, "gold", refresh.GOLD).collect()}


def test_finished_days_change_nothing(spark, tmp_path):
    topic, layout = _messages(spark), Layout(str(tmp_path / "layers"))
    log = refresh.refresh_all(topic, layout).collect()
    assert sorted((r.run_date.day, r.window_start, r.previous_avg_price, r.avg_price) for r in log if r.run_date.day > 1) == [
        (2, datetime(2024, 1, 1, 12, 0), 10, 20),
        (2, datetime(2024, 1, 2, 9, 0), None, 5),
        (3, datetime(2024, 1, 3, 9, 0), None, 6),
    ]
    files = _files(layout.base)
    for day in (1, 3, 4):
        refresh.refresh_day(topic, layout, date(2024, 1, day))
    assert _files(layout.base) == files


@pytest.mark.parametrize("step", ["silver", "gold_changes", "gold"])
def test_stopped_run_can_be_repeated(spark, tmp_path, monkeypatch, step):
    topic, layout = _messages(spark), Layout(str(tmp_path / "layers"))
    whole = Layout(str(tmp_path / "whole"))
    want = {tuple(r) for r in refresh.refresh_all(topic, whole).collect()}
    refresh.refresh_day(topic, layout, date(2024, 1, 1))

    def stop_at(write):
        def run(df, path, *args, **options):
            if path == layout.table(step):
                raise InterruptedError(step)
            return write(df, path, *args, **options)
        return run

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "publish_batch", stop_at(refresh.publish_batch))
        patch.setattr(refresh, "replace_snapshot", stop_at(refresh.replace_snapshot))
        refresh.refresh_day(topic, layout, date(2024, 1, 2))
    assert {tuple(r) for r in refresh.refresh_all(topic, layout).collect()} == want
    assert _gold(spark, layout) == _gold(spark, whole)
