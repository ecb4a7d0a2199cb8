"""Bar files read from storage: records of several lines, and files as a stream."""

from __future__ import annotations

import csv
import json
import random

import pytest
from pyspark.errors import StreamingQueryException

from tickstream.operators.history import messages, split_record
from tickstream.sources import history
from tickstream.sources.history import read_lines
from tickstream.sources.tables import publish_batch
from tickstream.streaming.jobs import run_to_end, start_replay


def _in_blocks(spark, folder, draw):
    """The files' lines as the text reader gives them, in blocks of a few lines."""
    rows = []
    for i, path in enumerate(sorted(folder.glob("*.csv"))):
        block = 0
        for at, line in enumerate(path.read_bytes().decode().removesuffix("\n").split("\n")):
            block = at if draw.random() < 0.2 else block
            rows.append((line, i, path.name, block))
    return spark.createDataFrame(rows, "line string, file_id long, file_name string, block long").coalesce(1)  # a task reads whole blocks


def _by_csv(path) -> list[tuple[int, list[str]]]:
    """First line and fields of every record, as Python's csv module reads them."""
    found = []
    with open(path, encoding="utf-8", newline="") as text:
        reader = csv.reader(text)
        first = 1
        for fields in reader:
            found.append((first, fields or [""]))
            first = reader.line_num + 1
    return found


def _fields(records) -> dict[str, list[tuple[int, list[str]]]]:
    rows = records.select("file_name", "line_no", split_record("line").alias("fields")).collect()
    found = {}
    for row in sorted(rows):
        found.setdefault(row.file_name, []).append((row.line_no, row.fields))
    return found


def test_records_over_several_lines_equal_pythons_csv(spark, tmp_path):
    draw = random.Random(5)
    # Made-up fields: line breaks in quotes, doubled quotes, and quotes that are out of place.
    fields = ["1.5", "", "a b", '"1,5"', '"two\nlines"', '"a\r\n\nb, c"', '"say ""no""\n"', 'x"y', '"z"w', '""', '"",', 'é"']
    for i in range(12):
        ends = "\r\n" if i % 3 == 0 else "\n"
        rows = [",".join(draw.choice(fields[: 4 + i]) for _ in range(draw.randint(1, 5))) for _ in range(40)]
        (tmp_path / f"{i}.csv").write_text(ends.join(rows) + ends, encoding="utf-8", newline="")
    (tmp_path / "open.csv").write_text('a,b\n1,"left open\n2,3\n' + "4,5\n" * 50 + "6,7", encoding="utf-8")
    wanted = {path.name: _by_csv(path) for path in tmp_path.glob("*.csv")}
    assert _fields(history.numbered_records(_in_blocks(spark, tmp_path, draw))) == wanted
    assert _fields(read_lines(spark, str(tmp_path))) == wanted


def test_a_stray_quote_leaves_the_lines_apart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history, "LONGEST_RECORD", 100)
    lines = ["time,close,volume", '1,"2,3', *["4,5,6"] * 60]
    (tmp_path / "stray.csv").write_text("\n".join(lines), encoding="utf-8")
    rows = read_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == list(enumerate(lines, 1))


def test_messages_of_few_files_never_broadcast_the_lines(spark, tmp_path, capsys):
    for name in "ab":
        rows = [f"2024-01-01 00:{i % 60:02d}:00,{i}.5,{i}" for i in range(500)]
        (tmp_path / f"{name}.csv").write_text("\n".join(["timestamp,price,volume", *rows]) + "\n")
    sent = messages(read_lines(spark, str(tmp_path)), few_files=True)
    assert sent.count() == 1000
    sent.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan


def test_a_stopped_replay_goes_on_after_the_last_finished_batch(spark, tmp_path):
    bars = tmp_path / "bars"
    bars.mkdir()
    for i in range(5):
        rows = [f"2024-01-0{i + 1} 00:0{n}:00,{n}.5,{i}" for n in range(4)]
        (bars / f"{i}.csv").write_text("\n".join(["time,close,volume", *rows]), encoding="utf-8")
    table, sent = str(tmp_path / "messages"), []

    def send(messages, batch_id):
        if batch_id == 2 and sent.count(2) == 0:
            sent.append(batch_id)
            raise ConnectionError("made up for this test")
        sent.append(batch_id)
        publish_batch(messages, table, batch_id)

    def replay():
        run_to_end(start_replay(spark, str(bars), send, str(tmp_path / "checkpoint"), files_per_batch=1))

    with pytest.raises(StreamingQueryException):
        replay()
    assert spark.read.parquet(table).count() == 8
    replay()
    assert sent == [0, 1, 2, 2, 3, 4]
    found = [json.loads(row.value) for row in spark.read.parquet(table).collect()]
    assert sorted((x["volume"], x["price"]) for x in found) == [(i, n + 0.5) for i in range(5) for n in range(4)]
    replay()
    assert len(sent) == 6
