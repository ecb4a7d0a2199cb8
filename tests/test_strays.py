"""Gold without strays against medians taken in plain Python."""

import math
from collections import defaultdict
from datetime import datetime
from statistics import median

import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from tickstream.operators.strays import hourly_medians, summarize_without_strays
from tickstream.plans import feed
from tickstream.sources.catalog import table_path


def expected(ticks, limit=0.1):
    hours, minutes = defaultdict(list), defaultdict(list)
    for _, price, volume, time in ticks:
        hours[time.replace(minute=0, second=0, microsecond=0)].append(price)
        minutes[time.replace(second=0, microsecond=0)].append((price, volume))
    medians = {hour: median(prices) for hour, prices in hours.items()}
    found = {}
    for minute, rows in minutes.items():
        middle = medians[minute.replace(minute=0)]
        kept = [(p, v) for p, v in rows if abs(p - middle) <= limit * middle]
        values = (sum(p for p, _ in kept) / len(kept), sum(v for _, v in kept)) if kept else (None, None)
        found[minute.replace(tzinfo=None)] = (*values, len(rows) - len(kept))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_plain_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    table = pq.read_table(table_path(path, "tick_messages"), columns=["partition", "offset", "value"])
    _, ticks, _ = bf.layers((r["partition"], r["offset"], r["value"]) for r in table.to_pylist())
    want = expected([t for t in ticks if math.isfinite(t[1]) and math.isfinite(t[2])])
    got = {r.window_start: tuple(r[1:]) for r in feed.gold_without_strays(spark, path).collect()}
    assert got.keys() == want.keys()
    for minute, values in want.items():
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[minute], values)), minute


def test_medians_and_strays_by_hand(spark):
    # Made up for the test: an even hour whose middle prices lie in different bands, and an hour of one tick.
    prices = [(0, 10.0), (0, 11.0), (1, 12.0), (2, 500.0), (60, 3.0)]
    rows = [("", price, 1.0, datetime(2024, 1, 1, 12 + at // 60, at % 60)) for at, price in prices]
    ticks = spark.createDataFrame(rows, "timestamp string, price double, volume double, event_time timestamp")
    assert sorted(r["median"] for r in hourly_medians(ticks).collect()) == [3.0, 11.5]
    found = [tuple(r)[1:] for r in summarize_without_strays(ticks).orderBy("window_start").collect()]
    assert found == [(11.0, 1.0, 1), (12.0, 1.0, 0), (None, None, 1), (3.0, 1.0, 0)]
    assert summarize_without_strays(ticks.limit(0)).count() == 0
