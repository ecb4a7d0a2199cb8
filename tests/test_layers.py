import json
import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tickstream.operators import ticks
from tickstream.operators.aggregate import flatten, summarize
from tickstream.plans import feed
from tickstream.plans.layers import read_layer, run_layers
from tickstream.schema import TOPIC_RECORD
from tickstream.sources.catalog import table_path
from tickstream.sources.tables import Layout


def _close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def topic_rows(spark, ticks_in):
    """Topic records built from (time, price, volume) triples, one partition."""
    rows = []
    for offset, (ts, price, volume) in enumerate(ticks_in):
        payload = json.dumps({"timestamp": ts, "price": price, "volume": volume}).encode()
        rows.append((None, bytearray(payload), "ticks", 0, offset, datetime(2024, 1, 1, 13), 1))
    return spark.createDataFrame(rows, TOPIC_RECORD)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gold_matches_bruteforce(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    table = pq.read_table(table_path(path, "tick_messages"), columns=["partition", "offset", "value"])
    bronze, silver, gold = bf.layers((r["partition"], r["offset"], r["value"]) for r in table.to_pylist())
    want = {k.replace(tzinfo=None): v for k, v in gold.items()}
    got = {r.window_start: (r.avg_price, r.total_volume) for r in feed.tick_feed_to_gold(spark, path).collect()}
    assert got.keys() == want.keys()
    assert all(_close(got[k][0], want[k][0]) and _close(got[k][1], want[k][1]) for k in want)
    assert feed.bronze_ingest(spark, path).count() == len(bronze)
    assert feed.silver_transform(spark, path).count() == len(silver)


def test_nan_and_infinity_propagate_and_finite_variant_drops_them(spark):
    rows = [
        ("2024-01-01 12:00:01", 10.0, 1.0),
        ("2024-01-01 12:00:02", float("nan"), 1.0),
        ("2024-01-01 12:01:01", 10.0, float("inf")),
        ("2024-01-01 12:02:01", 5.0, 2.0),
    ]
    topic = topic_rows(spark, rows)
    full = {r.window.start: r for r in summarize(ticks.silver_from_topic(topic)).collect()}
    finite = {r.window.start: r for r in summarize(ticks.silver_from_topic(topic, finite_only=True)).collect()}
    assert math.isnan(full[datetime(2024, 1, 1, 12, 0)].avg_price)
    assert math.isinf(full[datetime(2024, 1, 1, 12, 1)].total_volume)
    assert finite[datetime(2024, 1, 1, 12, 0)].avg_price == 10.0
    assert datetime(2024, 1, 1, 12, 1) not in finite
    assert finite[datetime(2024, 1, 1, 12, 2)] == full[datetime(2024, 1, 1, 12, 2)]


def test_dedupe_is_idempotent_and_nan_equals_nan(spark, sf0001):
    once = feed.dedupe_ticks(spark, sf0001)
    assert ticks.dedupe(once).count() == once.count()
    df = spark.createDataFrame(
        [("a", float("nan"), 1.0, datetime(2024, 1, 1)), ("a", float("nan"), 1.0, datetime(2024, 1, 1))],
        "timestamp string, price double, volume double, event_time timestamp",
    )
    assert ticks.dedupe(df).count() == 1


def test_hourly_totals_equal_summed_minutes(spark, sf001):
    hourly = feed.window_summary_hourly(spark, sf001)
    minutes = flatten(feed.gold_direct(spark, sf001)).groupBy(
        F.date_trunc("hour", "window_start").alias("window_start")
    ).agg(F.sum("total_volume").alias("minutes_volume"))
    joined = hourly.join(minutes, "window_start", "full")
    assert joined.where(F.col("total_volume").isNull() | F.col("minutes_volume").isNull()).count() == 0
    for r in joined.collect():
        assert _close(r.total_volume, r.minutes_volume)


def test_finite_gold_equals_gold_where_all_ticks_are_finite(spark, sf001):
    gold = feed.gold_direct(spark, sf001).alias("g")
    finite = feed.gold_aggregate_finite(spark, sf001).alias("f")
    assert finite.where(F.isnan("avg_price") | F.isnan("total_volume")).count() == 0
    assert finite.where(F.abs("total_volume") == float("inf")).count() == 0
    joined = finite.join(gold, "window").where(
        ~F.isnan("g.avg_price") & (F.abs("g.avg_price") != float("inf"))
        & ~F.isnan("g.total_volume") & (F.abs("g.total_volume") != float("inf"))
    )
    rows = joined.select("f.avg_price", "g.avg_price", "f.total_volume", "g.total_volume").collect()
    assert rows
    for fa, ga, fv, gv in rows:
        assert _close(fa, ga) and _close(fv, gv)


def test_layer_reconciliation_laws(spark, sf001):
    r = feed.layer_reconciliation(spark, sf001).collect()[0]
    assert r.records >= r.bronze_rows >= r.silver_rows >= r.gold_windows
    assert _close(r.silver_volume, r.gold_volume)


def test_future_guard(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 3, 11, 0, 59),), (datetime(2024, 3, 11, 1, 0, 1),), (datetime(2019, 1, 1),)],
        "event_time timestamp",
    )
    kept = ticks.future_guard(df, datetime(2024, 3, 11), "1 hour").collect()
    assert [r.event_time for r in kept] == [datetime(2024, 3, 11, 0, 59), datetime(2019, 1, 1)]


def test_ingest_stamp_uses_clock(spark, sf0001):
    clock = datetime(2024, 3, 11)
    stamped = feed.ingest_stamp(spark, sf0001, clock)
    assert stamped.select("ingest_ts").distinct().collect()[0][0] == clock
    live = feed.ingest_stamp(spark, sf0001)
    assert live.select("ingest_ts").distinct().count() == 1


def test_future_guard_on_feed_drops_only_ticks_past_the_bound(spark, sf001):
    valid = feed.valid_ticks(spark, sf001)
    kept = feed.future_tick_guard(spark, sf001)
    bound = datetime(2024, 3, 11, 1, 0)
    dropped = valid.join(kept.select("partition", "offset"), ["partition", "offset"], "left_anti")
    assert dropped.count() >= 1
    assert dropped.where(F.col("event_time") <= F.lit(bound)).count() == 0
    assert kept.where(F.col("event_time") > F.lit(bound)).count() == 0


def test_running_the_layers_again_leaves_the_same_rows(spark, sf0001, tmp_path):
    layout = Layout(str(tmp_path / "layers"))
    counts = []
    for _ in range(2):
        run_layers(feed.topic_archive(spark, sf0001), layout)
        counts.append([read_layer(spark, layout, layer).count() for layer in ("bronze", "silver", "gold")])
    assert counts[0] == counts[1]
