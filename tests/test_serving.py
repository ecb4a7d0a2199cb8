import math

from pyspark.sql import functions as F

from sqlcheck import same_rows
from tickstream.operators import serve
from tickstream.plans import feed, serving


def test_views_match_expected_sql(spark, sf001):
    for query, sql in [
        (serving.gold_snapshot, serving.GOLD_SNAPSHOT_SQL),
        (serving.dashboard_gold_view, serving.DASHBOARD_VIEW_SQL),
        (serving.price_series, serving.PRICE_SERIES_SQL),
        (serving.volume_series, serving.VOLUME_SERIES_SQL),
        (serving.latest_windows, serving.LATEST_WINDOWS_SQL),
    ]:
        only_spark, only_sql = same_rows(query(spark, sf001), sf001, sql, ["gold_minutes"])
        assert not only_spark and not only_sql


def test_series_are_sorted_oldest_first(spark, odd):
    ts = [r.timestamp for r in serving.dashboard_gold_view(spark, odd).collect()]
    assert ts == sorted(ts)


def test_missing_table_is_no_data(spark, tmp_path):
    empty = serving.gold_snapshot(spark, str(tmp_path / "nowhere"))
    assert empty.count() == 0 and empty.columns == ["window", "avg_price", "total_volume"]


def test_table_without_window_passes_through(spark):
    df = spark.createDataFrame([(2, 1.0), (1, 2.0)], "timestamp int, x double")
    assert [r.timestamp for r in serve.timeline(serve.series(df)).collect()] == [1, 2]


def test_latest_windows(spark, odd):
    view = serving.dashboard_gold_view(spark, odd)
    latest = serving.latest_windows(spark, odd).collect()
    assert len(latest) == 10
    ts = [r.timestamp for r in latest]
    assert ts == sorted(ts)
    cutoff = ts[0]
    assert view.where(F.col("timestamp") > cutoff).count() <= 10
    assert all(t >= cutoff for t in ts)
    assert serving.serve.timeline(view.limit(3), last=10).count() == 3


def test_spot_check_sample_size_and_matches(spark, sf001):
    stored = serving.gold_snapshot(spark, sf001)
    n = stored.count()
    checked = serving.gold_spot_check(spark, sf001, fraction=0.05, seed=7)
    k = checked.count()
    assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)
    # Checking fresh gold against itself: every sampled window matches.
    fresh = feed.gold_direct(spark, sf001)
    from tickstream.operators import ticks
    from tickstream.sources.catalog import topic_archive

    valid = ticks.valid_ticks(ticks.require_fields(ticks.decode_records(topic_archive(spark, sf001), keep=[])))
    self_check = serve.spot_check(fresh, valid, fraction=0.2, seed=3)
    assert self_check.count() > 0
    assert self_check.where(~F.col("matches")).count() == 0


def test_empty_folder_is_no_data_but_a_corrupt_table_fails(spark, tmp_path):
    import pytest

    from tickstream.sources.tables import read_gold

    empty = tmp_path / "empty"
    empty.mkdir()
    assert read_gold(spark, str(empty)).count() == 0
    broken = tmp_path / "broken"
    broken.mkdir()
    # Made-up bytes that are not a Parquet file.
    (broken / "part-00000.parquet").write_bytes(b"not parquet at all")
    with pytest.raises(Exception):
        read_gold(spark, str(broken)).count()


def test_spot_check_never_takes_a_non_finite_value_for_a_finite_one(spark):
    values = [(math.nan, 5.0), (math.inf, 5.0), (5.0, math.inf), (5.0, 5.0 + 1e-12), (math.nan, math.nan), (math.inf, math.inf)]
    df = spark.createDataFrame(values, "a double, b double")
    same = [r[0] for r in df.select(serve._same(F.col("a"), F.col("b"), 1e-9)).collect()]
    assert same == [False, False, False, True, True, True]


def test_a_reader_keeps_one_whole_version_of_a_snapshot(spark, tmp_path):
    from tickstream.sources.tables import read_table, replace_snapshot

    path = str(tmp_path / "gold")
    replace_snapshot(spark.range(3), path)
    before = read_table(spark, path)
    replace_snapshot(spark.range(5).repartition(3), path)
    (tmp_path / "gold" / "_unfinished" / "stopped").mkdir()
    assert before.count() == 3
    assert read_table(spark, path).count() == 5
    # The new version may be made from the current one.
    replace_snapshot(read_table(spark, path).where("id > 3"), path)
    assert [r.id for r in read_table(spark, path).collect()] == [4]


def test_a_snapshot_stream_keeps_two_versions(spark, tmp_path):
    from tickstream.sources.tables import read_table, replace_stream
    from tickstream.streaming.jobs import AVAILABLE_NOW, run_to_end

    source, path = str(tmp_path / "source"), str(tmp_path / "counts")
    for i in range(4):
        spark.range(i + 1).coalesce(1).write.mode("append").parquet(source)
    rows = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
    run_to_end(replace_stream(rows.groupBy("id").count(), path, str(tmp_path / "state"), trigger=AVAILABLE_NOW))
    assert sorted(p.name for p in (tmp_path / "counts").glob("version=*")) == ["version=3", "version=4"]
    assert {r.id: r["count"] for r in read_table(spark, path).collect()} == {0: 4, 1: 3, 2: 2, 3: 1}
