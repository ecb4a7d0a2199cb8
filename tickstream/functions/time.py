"""UTC time buckets that do not depend on the session time zone.

``date_trunc`` truncates in the session time zone; reports bucket arrival
and event times by UTC minute, hour and day whatever the session says.
Spark timestamps count microseconds from the epoch without leap seconds, so
a UTC bucket is plain integer arithmetic on that count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_floor(ts: Column | str, unit: str) -> Column:
    """Start of the UTC ``unit`` (minute, hour or day) holding ``ts``."""
    step = F.lit(MICROS[unit])
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(us - F.pmod(us, step))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS["day"])).cast("int"))
