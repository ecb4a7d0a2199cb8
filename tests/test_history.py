import csv
import gzip
import io
import math
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickstream.operators import history
from tickstream.plans import history as plans
from tickstream.sources.catalog import table_path
from tickstream.sources.history import read_lines
from tickstream.sources.tables import Layout

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$|^\s*[+-]?(nan|inf|infinity)\s*$", re.I)


def lines_df(spark, files):
    """Line rows of made-up CSV files: {file_id: [line, ...]}."""
    rows = [(fid, i + 1, "f.csv", line) for fid, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, file_name string, line string")


@pytest.mark.parametrize(
    "header, chosen",
    [
        ("Open time,Open,High,Low,Close,Volume", ("Open time", "Close", "Volume")),
        ("timestamp,Open time,price,Close,volume", ("timestamp", "price", "volume")),
        ("TIME,OPEN_TIME,PRICE,CLOSE,BaseVolume", ("OPEN_TIME", "CLOSE", "BaseVolume")),
        ("time,Close", ("time", "Close", None)),
        ("﻿Open time,Close,Volume", (None, "Close", "Volume")),
        ("close,CLOSE,volume,t", (None, "CLOSE", "volume")),
    ],
)
def test_column_mapping(spark, header, chosen):
    m = history.column_mapping(history.headers(lines_df(spark, {1: [header]}))).collect()[0]
    assert (m.time_column, m.price_column, m.volume_column) == chosen
    assert m.missing == [f for f, c in zip(("timestamp", "price", "volume"), chosen) if c is None]


def test_typed_rows_edge_cases(spark):
    files = {1: ["Open time,Close,Volume", "2024-01-01,1.5,2", "2024-01-02,bad,2", "2024-01-03,1",
                 ",1,2", "2024-01-04,1,2,extra", "", "2024-01-05, 3 ,nan\r", '"2024-01-06","1,5","2"',
                 "2024-01-07,1e400,-INF"]}
    got = {r.line_no: (r.timestamp, r.price, r.volume)
           for r in history.typed_rows(lines_df(spark, files)).collect()}
    assert got[2] == ("2024-01-01", 1.5, 2.0)
    assert 3 not in got and 4 not in got and 7 not in got
    assert got[5] == ("", 1.0, 2.0)
    assert got[6] == ("2024-01-04", 1.0, 2.0)
    assert got[8][1] == 3.0 and math.isnan(got[8][2])
    assert 9 not in got  # "1,5" is one quoted field, not a number
    assert got[10] == ("2024-01-07", math.inf, -math.inf)
    rejected = {r.line_no: r.reason for r in history.rejected_rows(lines_df(spark, files)).collect()}
    assert rejected == {3: "price", 4: "volume", 9: "price"}


def test_scan_map_keeps_later_duplicate_and_nulls_short_records(spark):
    files = {1: ['a,b,a', '1,"x,""y""",3', "4"]}
    recs = history.records(lines_df(spark, files))
    fields = history.fields_map(F.col("map_keys"), F.col("map_pos"), F.col("values"))
    got = {r.line_no: r.fields for r in recs.select("line_no", fields.alias("fields")).collect()}
    assert got[2] == {"a": "3", "b": 'x,"y"'}
    assert got[3] == {"a": None, "b": None}


# Time, price and volume column for the headers that have all three.
CHOSEN = {
    "Open time,Open,High,Low,Close,Volume,Close time,Quote asset volume,Number of trades,"
    "Taker buy base asset volume,Taker buy quote asset volume,Ignore": ("Open time", "Close", "Volume"),
    "Close,Volume,Open time,Open,High,Low": ("Open time", "Close", "Volume"),
    "TIME,OPEN_TIME,PRICE,CLOSE,BaseVolume": ("OPEN_TIME", "CLOSE", "BaseVolume"),
    "time,open,high,low,close,BaseVolume": ("time", "close", "BaseVolume"),
    "timestamp,price,volume": ("timestamp", "price", "volume"),
}


def _python_typed(lines):
    files = {}
    for r in lines:
        files.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    typed, rejected = {}, {}
    for fid, ls in files.items():
        ls.sort()
        reader = csv.reader(io.StringIO("\n".join(t for _, t in ls), newline=""))
        header = next(reader)

        if ",".join(header) not in CHOSEN:
            continue
        t, p, v = CHOSEN[",".join(header)]
        for rec in reader:
            if not rec:
                continue
            d = dict(zip(header, rec))
            key = (fid, reader.line_num)
            if d.get(p) is None or not NUMBER.match(d[p]):
                rejected[key] = "price"
            elif d.get(v) is None or not NUMBER.match(d[v]):
                rejected[key] = "volume"
            else:
                typed[key] = (d.get(t), float(d[p]), float(d[v]))
    return typed, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_rows_match_python_csv(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    typed, rejected = _python_typed(pq.read_table(table_path(path, "history_lines")).to_pylist())
    got = {(r.file_id, r.line_no): (r.timestamp, r.price, r.volume)
           for r in plans.csv_typed_rows(spark, path).collect()}
    assert got.keys() == typed.keys()
    for k, want in typed.items():
        assert got[k][0] == want[0]
        assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(got[k][1:], want[1:]))
    got_rej = {(r.file_id, r.line_no): r.reason for r in plans.history_rejected_rows(spark, path).collect()}
    assert got_rej == rejected


def test_plain_and_gzip_files_give_the_same_rows(spark, sf001, tmp_path):
    table = pq.read_table(table_path(sf001, "history_lines")).to_pylist()
    by_file = {}
    for r in table:
        by_file.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    plain, packed = tmp_path / "plain", tmp_path / "gzip"
    plain.mkdir()
    packed.mkdir()
    for fid, ls in by_file.items():
        text = "\n".join(t for _, t in sorted(ls)) + "\n"
        (plain / f"bars_{fid}.csv").write_text(text, encoding="utf-8")
        with gzip.open(packed / f"bars_{fid}.csv.gz", "wt", encoding="utf-8") as fh:
            fh.write(text)
    cols = ["line_no", "timestamp", "price", "volume"]
    a = history.typed_rows(read_lines(spark, str(plain))).select(cols)
    b = history.typed_rows(read_lines(spark, str(packed))).select(cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    lines = read_lines(spark, str(plain))
    assert lines.count() == len(table)
    assert lines.groupBy("file_id").agg(F.max("line_no").alias("n"), F.count("*").alias("c")).where(
        "n != c").count() == 0
    # Hadoop's line reader drops a byte-order mark at the start of a file, so
    # files read from storage are compared with the line table only where the
    # header has none.
    with_bom = [fid for fid, ls in by_file.items() if min(ls)[1].startswith("\ufeff")]
    from_table = plans.csv_typed_rows(spark, sf001).where(~F.col("file_id").isin(with_bom))
    names = {f"bars_{fid}.csv" for fid in by_file if fid not in with_bom}
    kept = read_lines(spark, str(plain)).where(F.col("file_name").isin(names))
    cols_t = ["timestamp", "price", "volume"]
    assert history.typed_rows(kept).count() == from_table.count()
    assert history.typed_rows(kept).select(cols_t).exceptAll(from_table.select(cols_t)).count() == 0


def test_publish_roundtrips_through_decode(spark, sf0001):
    from tickstream.functions.json import decode_ticks

    msgs = plans.history_publish(spark, sf0001)
    typed = plans.csv_typed_rows(spark, sf0001)
    back = decode_ticks(msgs, keep=["file_id", "line_no"])
    diff = back.exceptAll(typed.select(back.columns))
    assert msgs.count() == typed.count() and diff.count() == 0


def test_history_and_live_counts_shared_ticks_once(spark, sf0001):
    from tickstream.plans import feed

    pooled = plans.history_and_live_gold(spark, sf0001).alias("p")
    live = feed.gold_direct(spark, sf0001).alias("l")
    hist = plans.history_backfill(spark, sf0001).alias("h")
    only_live = pooled.join(live, "window").join(hist, "window", "left_anti")
    only_hist = pooled.join(hist, "window").join(live, "window", "left_anti")

    def differ(a, b):
        return ~F.coalesce(
            (F.abs(F.col(f"{a}.total_volume") - F.col(f"{b}.total_volume"))
             <= 1e-9 * F.abs(F.col(f"{b}.total_volume")))
            | (F.isnan(f"{a}.total_volume") & F.isnan(f"{b}.total_volume")),
            F.lit(False),
        )

    assert only_live.count() > 0 and only_hist.count() > 0
    assert only_live.where(differ("p", "l")).count() == 0
    assert only_hist.where(differ("p", "h")).count() == 0
    windows = pooled.select("window").distinct().count()
    assert windows == live.select("window").union(hist.select("window")).distinct().count()
    # Windows fed by both: shared ticks count once, none is lost.
    both = pooled.join(live, "window").join(hist, "window").select(
        F.col("p.total_volume").alias("p"), F.col("l.total_volume").alias("l"),
        F.col("h.total_volume").alias("h"))
    finite = both.where(~F.isnan("p") & ~F.isnan("l") & ~F.isnan("h") & (F.abs("p") != float("inf")))
    for p_, l_, h_ in finite.collect():
        assert max(l_, h_) - 1e-9 * abs(p_) <= p_ <= l_ + h_ + 1e-9 * abs(p_)



@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (plans.csv_history_scan, plans.HISTORY_SCAN_SQL),
        (plans.csv_column_mapping, plans.COLUMN_MAPPING_SQL),
        (plans.csv_typed_rows, plans.TYPED_ROWS_SQL),
        (plans.history_rejected_rows, plans.REJECTED_ROWS_SQL),
    ],
)
def test_matches_expected_sql(spark, data_dir, folder, query, sql):
    from sqlcheck import same_rows

    path = f"{data_dir}/{folder}"
    only_spark, only_sql = same_rows(query(spark, path), path, sql, ["history_lines"])
    assert not only_spark and not only_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_gold_matches_python(spark, data_dir, folder):
    import bruteforce as bf

    path = f"{data_dir}/{folder}"
    typed, _ = _python_typed(pq.read_table(table_path(path, "history_lines")).to_pylist())
    silver = {}
    for ts, price, volume in typed.values():
        et = bf.event_time(ts)
        if et is None or not ((price > 0 or math.isnan(price)) and (volume >= 0 or math.isnan(volume))):
            continue
        key = (ts, "nan" if math.isnan(price) else price, "nan" if math.isnan(volume) else volume, et)
        silver.setdefault(key, (price, volume, et))
    sums = {}
    for price, volume, et in silver.values():
        start = et.replace(second=0, microsecond=0, tzinfo=None)
        n, ps, vs = sums.get(start, (0, 0.0, 0.0))
        sums[start] = (n + 1, ps + price, vs + volume)
    got = {r.window.start: (r.avg_price, r.total_volume) for r in plans.history_backfill(spark, path).collect()}
    assert got.keys() == sums.keys()
    for k, (n, ps, vs) in sums.items():
        for a, b in zip(got[k], (ps / n, vs)):
            assert (math.isnan(a) and math.isnan(b)) or abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_publish_sends_a_file_in_line_order_from_one_task(spark, sf001):
    sent = plans.history_publish(spark, sf001).select(F.spark_partition_id(), "file_id", "line_no").collect()
    lines, tasks = {}, {}
    for task, file_id, line_no in sent:
        lines.setdefault(file_id, []).append(line_no)
        tasks.setdefault(file_id, set()).add(task)
    assert all(own == sorted(set(own)) for own in lines.values())
    assert all(len(own) == 1 for own in tasks.values())


def test_a_line_with_ten_thousand_quoted_fields_splits(spark):
    line = ",".join(f'"a,{i}"' for i in range(10_000))
    found = spark.createDataFrame([(line,), ('"x""y",,z',)], "line string")
    rows = found.select(history.split_record(F.col("line"))).collect()
    assert rows[0][0] == [f"a,{i}" for i in range(10_000)]
    assert rows[1][0] == ['x"y', "", "z"]


def test_backfill_again_leaves_the_same_rows(spark, sf0001, tmp_path):
    lines = spark.read.parquet(table_path(sf0001, "history_lines"))
    layout = Layout(str(tmp_path / "history"))
    counts = []
    for _ in range(2):
        plans.backfill(spark, lines, layout)
        counts.append([spark.read.parquet(layout.table(t)).count() for t in ("bronze", "silver", "gold")])
    assert counts[0] == counts[1]


def test_backfill_takes_preferred_column_names(spark, tmp_path):
    text = ["when,last,amount", "1709510400,2.5,4"]
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(text, 1)], "file_id int, line_no int, line string")
    layout = Layout(str(tmp_path / "named"))
    report = plans.backfill(spark, lines, layout, time="when", price="last", volume="amount")
    assert report.count() == 0
    gold = spark.read.parquet(layout.table("gold")).collect()
    assert [(r.avg_price, r.total_volume) for r in gold] == [(2.5, 4.0)]
