from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickstream.functions.event_time import event_time

CASES = [
    ("2024-01-01 00:00:07.179575", datetime(2024, 1, 1, 0, 0, 7, 179575)),
    ("2024-01-01T02:00:00+02:00", datetime(2024, 1, 1)),
    ("2024-03-04T09:00Z", datetime(2024, 3, 4, 9)),
    ("2024-03-04 09:00+05:30", datetime(2024, 3, 4, 3, 30)),
    ("2024-03-04 09:00 -0100", datetime(2024, 3, 4, 10)),
    ("2024-03-04 09:00", datetime(2024, 3, 4, 9)),
    ("2024-01-01", datetime(2024, 1, 1)),
    ("2024-03-05T14:52:30.150Z", datetime(2024, 3, 5, 14, 52, 30, 150000)),
    ("1700000000", datetime(2023, 11, 14, 22, 13, 20)),
    ("1.7e12", datetime(2023, 11, 14, 22, 13, 20)),
    ("1700000000.5", datetime(2023, 11, 14, 22, 13, 20, 500000)),
    ("1700000000123", datetime(2023, 11, 14, 22, 13, 20, 123000)),
    ("  1700000000  ", datetime(2023, 11, 14, 22, 13, 20)),
    ("99999999999", datetime(5138, 11, 16, 9, 46, 39)),
    ("100000000000", datetime(1973, 3, 3, 9, 46, 40)),
    ("99999999999999.992188", datetime(5138, 11, 16, 9, 46, 39, 999992)),
    ("100000000000000", None),
    ("2024", datetime(1970, 1, 1, 0, 33, 44)),
    ("-1", datetime(1969, 12, 31, 23, 59, 59)),
    ("1700000000123456", None),
    ("1e40", None),
    ("12:30:00", None),
    ("2024-13-01", None),
    ("2024-02-30", None),
    ("junk", None),
    ("", None),
    ("N/A", None),
    (None, None),
]


def _run(spark, values, unit="auto"):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(event_time(F.col("t"), unit)).collect()]


def test_auto_unit(spark):
    got = _run(spark, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_independent_of_session_zone(spark):
    values = [c[0] for c in CASES]
    as_utc = spark.createDataFrame([(v,) for v in values], "t string").select(
        F.unix_micros(event_time(F.col("t"))).alias("us")
    )
    before = [r.us for r in as_utc.collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [r.us for r in as_utc.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_forced_units(spark):
    assert _run(spark, ["1709510400", "1709510400123"], "ms") == [
        datetime(1970, 1, 20, 18, 51, 50, 400000),
        datetime(2024, 3, 4, 0, 0, 0, 123000),
    ]
    assert _run(spark, ["1709510400", "1.7e12", "2024-03-04"], "s") == [
        datetime(2024, 3, 4),
        None,
        datetime(2024, 3, 4),
    ]


def test_rejects_unknown_unit():
    with pytest.raises(ValueError):
        event_time(F.col("t"), "us")


def test_unknown_zones_are_null_and_white_space_is_trimmed(spark):
    texts = ["2024-03-04 10:00:00" + z for z in ("+5:30", " PST", " Europe/Paris", " UTC+3")]
    texts += ["\t1700000000\n", "1700000000.9999999999999"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(event_time(F.col("t")).cast("string")).collect()]
    assert got == [None] * 4 + ["2023-11-14 22:13:20", "2023-11-14 22:13:20.999999"]
