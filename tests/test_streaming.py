import os
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickstream.operators import ticks
from tickstream.operators.monitoring import stream_late_drops
from tickstream.operators.quality import decode_ticks_with_arrival, quarantine
from tickstream.plans import feed, streams
from tickstream.plans.layers import run_bronze, run_silver
from tickstream.schema import BRONZE, TOPIC_RECORD
from tickstream.sources.catalog import table_path, topic_archive
from tickstream.sources.keys import store_keys, without_held
from tickstream.sources.tables import Layout, append_stream, publish_batch, read_table, stream_table
from tickstream.streaming import jobs

NOW = jobs.AVAILABLE_NOW


def _write_batches(folder, tables):
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, t in enumerate(tables):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _bronze_table(rows):
    ts = [datetime(2024, 1, 1, *map(int, t.split(":"))) for t, _ in rows]
    return pa.table({
        "timestamp": [label for _, label in rows],
        "price": [1.0] * len(rows),
        "volume": [1.0] * len(rows),
        "event_time": pa.array(ts, pa.timestamp("us", tz="UTC")),
        "ingest_ts": pa.array(ts, pa.timestamp("us", tz="UTC")),
    })


def test_silver_stream_drops_late_ticks_with_lagging_watermark(spark, tmp_path):
    batches = [
        [("12:00:00", "a"), ("12:00:00", "a"), ("12:30:00", "b")],
        [("12:05:00", "late1"), ("12:30:00", "b"), ("12:00:00", "a")],
        [("12:06:00", "late2"), ("12:20:00", "edge"), ("12:20:01", "in"), ("12:31:00", "c")],
    ]
    src = str(tmp_path / "bronze")
    _write_batches(src, [_bronze_table(b) for b in batches])
    bronze = stream_table(spark, src, BRONZE, maxFilesPerTrigger=1)
    out = str(tmp_path / "silver")
    q = append_stream(jobs.silver_rows(bronze), out, str(tmp_path / "cp"), trigger=NOW)
    jobs.run_to_end(q)
    assert sorted(r.timestamp for r in spark.read.parquet(out).collect()) == ["a", "b", "c", "in", "late1"]


def _archive_batches(sf0001, n=3):
    """The sf0.001 archive cut into n arrival-ordered files; the last file
    also repeats a record of the first (a landed copy)."""
    table = pq.read_table(table_path(sf0001, "tick_messages")).sort_by(
        [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")]
    )
    size = -(-table.num_rows // n)
    parts = [table.slice(i * size, size) for i in range(n)]
    parts[-1] = pa.concat_tables([parts[-1], parts[0].slice(0, 1)])
    schema = pa.schema([f for f in parts[0].schema])
    return [p.cast(schema) for p in parts]


def _core(df):
    return df.select("timestamp", "price", "volume", "event_time")


def test_gold_stream_equals_batch_gold(spark, sf0001, tmp_path):
    layout = Layout(str(tmp_path / "layers"))
    run_bronze(topic_archive(spark, sf0001), layout)
    run_silver(spark, layout)
    jobs.run_to_end(jobs.start_gold(spark, layout, trigger=NOW))
    jobs.run_to_end(jobs.start_gold(spark, layout, trigger=NOW))
    streamed = read_table(spark, layout.table("gold"))
    batch = feed.gold_direct(spark, sf0001)
    joined = streamed.alias("s").join(batch.alias("b"), "window", "full")
    assert joined.count() == batch.count() == streamed.count()
    close = (F.abs(F.col("s.total_volume") - F.col("b.total_volume")) <= 1e-9 * F.abs("b.total_volume")) | (
        F.isnan("s.total_volume") & F.isnan("b.total_volume"))
    assert joined.where(~F.coalesce(close, F.lit(False))).count() == 0


@pytest.mark.parametrize("query", [streams.bronze_ingest_stream, streams.stream_dedupe])
def test_bounded_stream_queries_match_batch(spark, sf0001, query):
    got = query(spark, sf0001)
    if query is streams.bronze_ingest_stream:
        want = ticks.bronze(topic_archive(spark, sf0001))
    else:
        want = feed.dedupe_ticks(spark, sf0001)
    assert _core(got).exceptAll(_core(want)).count() == 0
    assert got.count() == want.count()


def test_topic_schema_matches_archive(sf0001):
    names = pq.read_schema(table_path(sf0001, "tick_messages")).names
    assert sorted(names) == sorted(TOPIC_RECORD.fieldNames())


def test_silver_stream_is_a_subset_of_batch_silver(spark, sf0001):
    streamed = _core(streams.silver_transform_stream(spark, sf0001))
    batch = _core(feed.silver_transform(spark, sf0001))
    assert streamed.exceptAll(batch).count() == 0
    assert streamed.count() == streamed.dropDuplicates().count()


def test_incremental_gold_stream_equals_batch_gold(spark, sf0001, tmp_path):
    # Silver appended in three micro-batches; each merges only touched days.
    layout = Layout(str(tmp_path / "layers"))
    run_bronze(topic_archive(spark, sf0001), layout)
    bronze = read_table(spark, layout.table("bronze"), "parquet", BRONZE)
    silver = ticks.silver(bronze).withColumn("_k", F.abs(F.xxhash64("timestamp")) % 3)
    for k in range(3):
        silver.where(F.col("_k") == k).drop("_k").write.mode("append").parquet(layout.table("silver"))
        jobs.run_to_end(jobs.start_gold_incremental(spark, layout, trigger=NOW))
    streamed = spark.read.parquet(layout.table("gold")).select("window", "avg_price", "total_volume")
    batch = feed.gold_direct(spark, sf0001)
    joined = streamed.alias("s").join(batch.alias("b"), "window", "full")
    assert streamed.count() == batch.count() == joined.count()
    close = (F.abs(F.col("s.total_volume") - F.col("b.total_volume")) <= 1e-9 * F.abs("b.total_volume")) | (
        F.isnan("s.total_volume") & F.isnan("b.total_volume"))
    same_avg = (F.abs(F.col("s.avg_price") - F.col("b.avg_price")) <= 1e-9 * F.abs("b.avg_price")) | (
        F.isnan("s.avg_price") & F.isnan("b.avg_price"))
    assert joined.where(~F.coalesce(close & same_avg, F.lit(False))).count() == 0


def test_copy_stream_restart_repeats_nothing(spark, sf0001, tmp_path):
    layout = Layout(str(tmp_path / "layers"))
    run_bronze(topic_archive(spark, sf0001), layout)
    copy, cp = str(tmp_path / "copy"), str(tmp_path / "cp")
    for _ in range(2):
        jobs.run_to_end(jobs.start_copy(spark, layout.table("bronze"), BRONZE, copy, cp, trigger=NOW))
    source = read_table(spark, layout.table("bronze"), "parquet", BRONZE)
    copied = read_table(spark, copy, "parquet", BRONZE)
    assert copied.count() == source.count()
    assert copied.exceptAll(source).count() == 0


def test_complete_mode_gold_keeps_late_rows(spark, tmp_path):
    batches = [
        [("12:00:00", "a"), ("12:00:00", "a"), ("12:30:00", "b")],
        [("12:05:00", "late1"), ("12:30:00", "b"), ("12:00:00", "a")],
        [("12:06:00", "late2"), ("12:20:00", "edge"), ("12:20:01", "in"), ("12:31:00", "c")],
    ]
    layout = Layout(str(tmp_path / "layers"))
    _write_batches(layout.table("silver"), [_bronze_table(b) for b in batches])
    jobs.run_to_end(jobs.start_gold(spark, layout, trigger=NOW))
    got = {r.window.start.strftime("%H:%M"): r.total_volume for r in read_table(spark, layout.table("gold")).collect()}
    assert got == {"12:00": 3.0, "12:05": 1.0, "12:06": 1.0, "12:20": 2.0, "12:30": 2.0, "12:31": 1.0}


def test_half_written_batches_are_not_seen(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.createDataFrame([(1,), (2,)], "offset long")

    def stop(_rows):
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish_batch(rows, path, 0, before_showing=stop)
    assert read_table(spark, path, schema=rows.schema).isEmpty()
    for _ in range(2):
        publish_batch(rows, path, 0)
    publish_batch(rows.where("offset > 5"), path, 1)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, 0), (2, 0)]


def test_keys_are_looked_up_by_range(spark, tmp_path):
    path = str(tmp_path / "keys")
    rows = spark.createDataFrame([(p, o) for p in (0, 1) for o in (1, 9, 10, 25)], "partition int, offset long")
    store_keys(rows.where("partition = 0"), path, 0, offsets=10)
    store_keys(rows.where("offset = 25"), path, 1, offsets=10)
    assert sorted(os.listdir(path))[-3:] == ["range=0", "range=1", "range=2"]
    left = [tuple(r) for r in without_held(rows, rows, path, 2, offsets=10).collect()]
    assert sorted(left) == [(1, 1), (1, 9), (1, 10)]
    again = [tuple(r) for r in without_held(rows, rows, path, 1, offsets=10).collect()]
    assert (1, 25) in again and len(again) == 4
    high = spark.createDataFrame([(0, 99)], rows.schema)
    assert without_held(high, high, path, 2, offsets=10).count() == 1
