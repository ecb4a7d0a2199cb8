import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from tickstream.functions.json import decode_ticks, encode_ticks
from tickstream.plans import feed
from tickstream.sources.catalog import table_path

# Payloads made up for the test: well-formed, malformed and odd ticks.
PAYLOADS = [
    ('{"timestamp":1700000000123,"price":1.5,"volume":2}', ("1700000000123", 1.5, 2.0)),
    ('{"timestamp":1709630441.224,"price":1.5,"volume":2}', ("1709630441.224", 1.5, 2.0)),
    ('{"timestamp":1.7e12,"price":1,"volume":1}', ("1.7e12", 1.0, 1.0)),
    ('{"timestamp":"x","price":"1.5","volume":2}', ("x", None, 2.0)),
    ('{"timestamp":"x","price":"NaN","volume":"Infinity"}', ("x", None, None)),
    ('{"timestamp":"x","Price":1,"volume":1,"z":1}', ("x", None, 1.0)),
    ('{"timestamp":"x","price":NaN,"volume":Infinity}', ("x", math.nan, math.inf)),
    ('{"timestamp":"x","price":-Infinity,"volume":-1}', ("x", -math.inf, -1.0)),
    ('{"timestamp":true,"price":1,"volume":1}', (None, 1.0, 1.0)),
    ('{"timestamp":{"a":1},"price":1,"volume":1}', (None, 1.0, 1.0)),
    ('{"timestamp":[1,2],"price":1,"volume":1}', (None, 1.0, 1.0)),
    ('{"timestamp":"true","price":true,"volume":null}', ("true", None, None)),
    ('{\n  "timestamp": "2024-03-04 00:00:07.179",\n  "price": 1,\n  "volume": 0\n}',
     ("2024-03-04 00:00:07.179", 1.0, 0.0)),
    ('{"timestamp": "x", "pri', (None, None, None)),
    ('[{"timestamp":"x","price":1,"volume":1}]', (None, None, None)),
    ("a", (None, None, None)),
    ("", (None, None, None)),
    (None, (None, None, None)),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_decode_edge_cases(spark):
    rows = [(i, None if p is None else bytearray(p.encode())) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "i int, value binary")
    got = {r.i: (r.timestamp, r.price, r.volume) for r in decode_ticks(df, keep=["i"]).collect()}
    for i, (payload, want) in enumerate(PAYLOADS):
        assert all(_same(a, b) for a, b in zip(got[i], want)), (payload, got[i], want)


def test_invalid_utf8_is_replaced(spark):
    raw = bytearray(b'{"timestamp":"\xff1","price":1,"volume":1}')
    got = decode_ticks(spark.createDataFrame([(raw,)], "value binary")).collect()[0]
    assert got.timestamp == "�1" and got.price == 1.0


def test_encode_roundtrip_keeps_non_finite(spark):
    rows = [("a", 1.5, 2.0), ("1700000000", math.nan, math.inf), (None, -math.inf, 0.0),
            ('q"uote\\', 1e-7, 123456789.125)]
    df = spark.createDataFrame(rows, "timestamp string, price double, volume double")
    enc = encode_ticks(df)
    texts = [bytes(r.value).decode() for r in enc.collect()]
    assert '"price":NaN' in texts[1] and '"volume":Infinity' in texts[1]
    back = decode_ticks(enc).collect()
    for want, got in zip(rows, back):
        assert all(_same(a, b) for a, b in zip(want, (got.timestamp, got.price, got.volume)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_json(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    table = pq.read_table(table_path(path, "tick_messages"), columns=["partition", "offset", "value"])
    want = {(r["partition"], r["offset"]): bf.decode(r["value"]) for r in table.to_pylist()}
    got = {(r.partition, r.offset): (r.timestamp, r.price, r.volume)
           for r in feed.json_decode(spark, path).collect()}
    assert got.keys() == want.keys()
    bad = [k for k in want if not all(_same(a, b) for a, b in zip(got[k], want[k]))]
    assert not bad


def test_encode_roundtrip_on_feed(spark, sf0001):
    required = feed.required_fields(spark, sf0001)
    encoded = feed.json_encode_roundtrip(spark, sf0001)
    back = decode_ticks(encoded, keep=["partition", "offset"])
    joined = back.alias("b").join(required.alias("r"), ["partition", "offset"])
    same = (
        F.col("b.timestamp").eqNullSafe(F.col("r.timestamp"))
        & (F.col("b.price").eqNullSafe(F.col("r.price")))
        & (F.col("b.volume").eqNullSafe(F.col("r.volume")))
    )
    assert joined.count() == required.count()
    assert joined.where(~same).count() == 0


@pytest.mark.parametrize(
    "payload, wanted",
    [
        ('{"timestamp":"1","price":1,"volume":2} trailing', (None, None, None)),
        ('{"timestamp":"1","price":1,"volume":2}{"a":1}', (None, None, None)),
        ('{"timestamp":"1","price":1,"volume":2}]', (None, None, None)),
        ('{"timestamp":"1","price":1,"volume":2}}', (None, None, None)),
        ("{'timestamp':'1','price':1,'volume':2}", (None, None, None)),
        ('{"x":{"timestamp":5},"timestamp":1700000000.0,"price":1,"volume":2}', ("1700000000.0", 1.0, 2.0)),
        ('{"x":[{"price":"NaN"}],"timestamp":"1","price":Infinity,"volume":2}', ("1", math.inf, 2.0)),
        ('{"timestamp":"1","price":1,"volume":2},"x":{}', (None, None, None)),
        ('{"timestamp":"1","price":1,"volume":2},{"end of text":1}],[{}', (None, None, None)),
        (' {"a":[[[[[[{"b":"]}"}]]],[]]]],"timestamp":1700000000.0,"price":1,"volume":2}', ("1700000000.0", 1.0, 2.0)),
        ('{"a":"{[,\\"","timestamp":1.70e9,"b":[{"timestamp":3}],"price":NaN,"volume":"NaN"}', ("1.70e9", math.nan, None)),
    ],
)
def test_only_one_object_and_only_its_own_fields_count(spark, payload, wanted):
    df = spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")
    found = tuple(decode_ticks(df).first())
    assert all(_same(a, b) for a, b in zip(found, wanted)), found


def test_payloads_are_searched_once_for_each_raw_value(spark):
    df = spark.createDataFrame([(b'{"timestamp":1.50,"price":1,"volume":1}',)], "value binary")
    decoded = decode_ticks(df)
    # One search each for the spelling of time, price and volume; a repeated one would run again for every row.
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 3
    assert decoded.first().timestamp == "1.50"


@pytest.mark.parametrize(
    "payload, wanted",
    [
        ('{"timestamp":1E400,"price":1,"volume":2}', ("1E400", 1.0, 2.0)),
        ('{"volume" : 2 , "note":"price", "ok":true, "price":1e1,"timestamp":"null"}', ("null", 10.0, 2.0)),
        ('{"price":1,"price":null,"volume":7}', (None, None, 7.0)),
        ('{"timestamp":"","price":01,"volume":7}', (None, None, None)),
        ('{"timestamp":"","price":1,}', (None, None, None)),
        ("\x01a\x011\x012", (None, None, None)),
    ],
)
def test_flat_objects_keep_their_spelling_and_the_rules(spark, payload, wanted):
    # Payloads made up for the test.
    got = decode_ticks(spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")).first()
    assert (got.timestamp, got.price, got.volume) == wanted
