import csv
import io
import json
import math
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce as bf
from tickstream.functions.event_time import event_time
from tickstream.functions.json import decode_ticks, encode_ticks
from tickstream.operators.history import split_record

texts = st.one_of(st.none(), st.text(max_size=30))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(texts, doubles, doubles), min_size=1, max_size=40))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, "timestamp string, price double, volume double")
    back = decode_ticks(encode_ticks(df)).collect()
    for want, got in zip(rows, back):
        for a, b in zip(want, (got.timestamp, got.price, got.volume)):
            assert (a is None and b is None) or a == b or (
                isinstance(a, float) and math.isnan(a) and math.isnan(b)
            )


numeric = st.one_of(
    st.integers(min_value=-10**15, max_value=10**15).map(str),
    st.decimals(min_value=-10**14, max_value=10**14, places=6, allow_nan=False).map(str),
    st.floats(min_value=-1e15, max_value=1e15, allow_nan=False).map(lambda x: f"{x:e}"),
)
iso = st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2100, 1, 1)).map(
    lambda d: d.isoformat(sep=" ")
)
with_offset = st.tuples(
    st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2100, 1, 1)),
    st.sampled_from(["Z", "+02:00", "-05:30", "+00:00"]),
).map(lambda t: t[0].replace(microsecond=0).isoformat() + t[1])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(numeric, iso, with_offset, st.text(max_size=12)), min_size=1, max_size=60))
def test_event_time_agrees_with_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(event_time(F.col("t"))).collect()]
    for v, g in zip(values, got):
        want = bf.event_time(v)
        want = want.astimezone(timezone.utc).replace(tzinfo=None) if want else None
        assert g == want, v


field = st.text(alphabet=st.sampled_from(list('ab1 ,"x.')), max_size=6)


def _csv_line(fields):
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=5), min_size=1, max_size=20))
def test_csv_split_agrees_with_python_csv(spark, records):
    lines = [_csv_line(r) for r in records]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_record(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader([line])) if line else [""]
        assert got[i] == want, line


json_value = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-10**18, max_value=10**18),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
    st.lists(st.integers(), max_size=2),
    st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
payload = st.fixed_dictionaries(
    {},
    optional={"timestamp": json_value, "price": json_value, "volume": json_value, "Price": json_value,
              "note": st.text(max_size=20)},
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(payload, st.sampled_from(["", " ", "\n  "])), min_size=1, max_size=20))
def test_decode_agrees_with_python_json(spark, items):
    texts = []
    for obj, space in items:
        text = json.dumps(obj, separators=("," + space, ":" + space))
        texts.append(text)
    df = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in enumerate(texts)], "i int, value binary")
    got = {r.i: (r.timestamp, r.price, r.volume) for r in decode_ticks(df, keep=["i"]).collect()}
    for i, text in enumerate(texts):
        want = bf.decode(text.encode())
        assert got[i] == want, text
