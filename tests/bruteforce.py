"""Plain-Python statements of the tick rules, for checking the Spark jobs.

Written independently of the Spark code: the standard ``json`` module for
payloads, ``decimal`` and ``datetime`` for times. Only for small inputs.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone
from decimal import ROUND_DOWN, Decimal, InvalidOperation

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_ISO = re.compile(
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
    r"\s*(Z|[+-]\d{2}:?\d{2})?$"
)


class _Num(str):
    """A JSON number token, kept as its literal text."""


def _token(s):
    return _Num(s)


def decode(value: bytes | None):
    """(timestamp, price, volume) of a payload under the wire format."""
    if value is None:
        return (None, None, None)
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_float=_token, parse_int=_token, parse_constant=_token)
    except ValueError:
        return (None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None)
    ts = obj.get("timestamp")
    if isinstance(ts, _Num):
        ts = str(ts)
    elif not isinstance(ts, str):
        ts = None

    def num(v):
        if isinstance(v, _Num):
            return float(str(v))
        return None

    return (ts, num(obj.get("price")), num(obj.get("volume")))


def _from_seconds(sec: Decimal):
    if not (Decimal(-62135596800) <= sec < Decimal(253402300800)):
        return None
    micros = int((sec * 1_000_000).to_integral_value(rounding=ROUND_DOWN))
    return EPOCH + timedelta(microseconds=micros)


def event_time(raw: str | None, unit: str = "auto"):
    if raw is None:
        return None
    t = raw.strip()
    if _NUM.match(t):
        try:
            d = Decimal(t)
        except InvalidOperation:
            return None
        if unit == "s":
            return _from_seconds(d)
        if unit == "ms":
            return _from_seconds(d / 1000)
        if abs(d) < Decimal("1e11"):
            return _from_seconds(d)
        if abs(d) < Decimal("1e14"):
            return _from_seconds(d / 1000)
        return None
    m = _ISO.match(t)
    if not m or not re.match(r"^\d{4}-\d", t):
        return None
    y, mo, da, hh, mi, ss, frac, off = m.groups()
    try:
        base = datetime(int(y), int(mo), int(da), int(hh or 0), int(mi or 0), int(ss or 0),
                        tzinfo=timezone.utc)
    except ValueError:
        return None
    if frac:
        base += timedelta(microseconds=int((frac + "000000")[:6]))
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        digits = off[1:].replace(":", "")
        base -= sign * timedelta(hours=int(digits[:2]), minutes=int(digits[2:]))
    return base


def _key(x):
    # NaN equals NaN for de-duplication.
    return "nan" if isinstance(x, float) and math.isnan(x) else x


def layers(records):
    """records: iterable of (partition, offset, value). Returns
    (bronze, silver, gold) with gold as {minute_start: (avg, total)}."""
    seen = {}
    for p, o, v in records:
        seen[(p, o)] = v
    bronze = []
    for (p, o), v in seen.items():
        ts, price, vol = decode(v)
        et = event_time(ts)
        if price is not None and vol is not None and et is not None:
            bronze.append((p, o, ts, price, vol, et))
    silver = {}
    for p, o, ts, price, vol, et in bronze:
        if price > 0 and vol >= 0 or (math.isnan(price) and vol >= 0) or (
            price > 0 and math.isnan(vol)
        ) or (math.isnan(price) and math.isnan(vol)):
            silver.setdefault((ts, _key(price), _key(vol), et), (ts, price, vol, et))
    sums = {}
    for ts, price, vol, et in silver.values():
        start = et.replace(second=0, microsecond=0)
        n, ps, vs = sums.get(start, (0, 0.0, 0.0))
        sums[start] = (n + 1, ps + price, vs + vol)
    gold = {k: (ps / n, vs) for k, (n, ps, vs) in sums.items()}
    return bronze, list(silver.values()), gold
