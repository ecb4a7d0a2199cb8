"""Event time of a tick, derived from its raw time text.

Producers spell the time several ways: epoch seconds (whole or fractional),
epoch milliseconds (as a JSON number or as text), and ISO-8601 date-time
text with or without a zone offset. The rule, after trimming white space:

* a decimal number (optional sign, fraction, exponent) whose absolute value
  is below 1e11 is epoch seconds; from 1e11 to below 1e14 it is epoch
  milliseconds; anything larger is rejected. Fractions are kept, truncated
  (toward zero) to the microsecond. ``epoch_unit`` forces the unit whatever the size.
* otherwise, text that starts with four digits, a dash and a digit is an ISO
  date or date-time (``T`` or space, optional fraction, optional ``Z`` or
  ``+hh:mm``); without an offset it is UTC; a bare date is midnight.
* anything else is null.

Everything is a built-in expression, so the rule runs inside whole-stage
code generation and does not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A date, or a date and a time of day with an optional zone offset.
_ISO = (
    r"^[0-9]{4}-[0-9]{1,2}(-[0-9]{1,2}([T ]+[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]*)?)?"
    r"\s*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?)?)?$"
)
# A zone offset can only follow a time of day; "2024-01-01" ends in "-01" but
# has none.
_HAS_OFFSET = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]*)?)?\s*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"

# Epoch seconds of 0001-01-01 00:00:00 and of 10000-01-01 00:00:00 UTC: the
# range of instants a timestamp column can hold.
_MIN_SECONDS = -62135596800
_MAX_SECONDS = 253402300800


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _decimal(text: Column) -> Column:
    # 26 integer digits and 12 fraction digits: exact for every number a feed
    # sends, null (not an error) for anything wider.
    # More fraction digits are cut off first, since a cast would round them.
    cut = F.regexp_replace(text, r"(\.[0-9]{12})[0-9]+$", "$1")
    return cut.try_cast("decimal(38,12)")


def _exact(n: int) -> Column:
    return F.lit(n).cast("decimal(38,12)")


def _micros_from_seconds(seconds: Column) -> Column:
    """Timestamp from a decimal number of seconds, truncated (toward zero) to
    the microsecond; null outside years 1 to 9999."""
    in_range = (seconds >= _exact(_MIN_SECONDS)) & (seconds < _exact(_MAX_SECONDS))
    micros = (seconds * F.lit(1_000_000)).cast("long")
    return F.when(in_range, F.timestamp_micros(micros))


# Whole numbers that are far inside all ranges, so that plain integers can hold their microseconds.
_SHORT_WHOLE = {"auto": r"^[0-9]{1,13}\z", "auto_us": r"^[0-9]{1,13}\z", "s": r"^[0-9]{1,11}\z", "ms": r"^[0-9]{1,13}\z"}


def _short_whole(text: Column, epoch_unit: str) -> Column:
    """Timestamp from a short whole number, the usual form; it takes far less time than decimals."""
    number = text.try_cast("long")
    in_seconds = {"s": F.lit(True), "ms": F.lit(False)}.get(epoch_unit, number < 10**11)
    return F.timestamp_micros(number * F.when(in_seconds, 1_000_000).otherwise(1000))


def _iso(text: Column) -> Column:
    """ISO date or date-time text; UTC unless the text carries an offset."""
    # Spark reads an offset only after seconds.
    with_offset = F.regexp_replace(text, r"^([^:]*:[0-9]{1,2})(\s*(?:Z|z|[+-].*))$", "$1:00$2").try_cast("timestamp")
    # Without an offset, read the wall clock as zone-free and place it at UTC,
    # so the result does not depend on the session time zone.
    wall = text.try_cast("timestamp_ntz")
    at_utc = F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall))
    return F.when(text.rlike(_HAS_OFFSET), with_offset).otherwise(at_utc)


def event_time(raw: Column, epoch_unit: str = "auto") -> Column:
    """Event time of the raw time text ``raw``.

    ``epoch_unit`` is ``"auto"`` (choose seconds or milliseconds by
    magnitude), ``"auto_us"`` (the same, and microseconds from 1e14 to below
    1e17), ``"s"`` or ``"ms"``.
    """
    if epoch_unit not in ("auto", "auto_us", "s", "ms"):
        raise ValueError(f"epoch_unit must be 'auto', 'auto_us', 's' or 'ms', not {epoch_unit!r}")
    text = F.btrim(raw, F.lit(" \t\n\r\v\f"))
    number = _decimal(text)
    if epoch_unit.startswith("auto"):
        # Exact decimal bounds: as doubles, numbers just below 1e14 round up
        # to it.
        size = F.abs(number)
        seconds = F.when(size < _exact(10**11), number).when(
            size < _exact(10**14), number / F.lit(1000)
        )
        if epoch_unit == "auto_us":
            seconds = seconds.when(size < _exact(10**17), number / F.lit(1_000_000))
    elif epoch_unit == "s":
        seconds = number
    else:
        seconds = number / F.lit(1000)
    return (
        F.when(text.rlike(_SHORT_WHOLE[epoch_unit]), _short_whole(text, epoch_unit))
        .when(text.rlike(_NUMERIC), _micros_from_seconds(seconds))
        .when(text.rlike(_ISO), _iso(text))
        .otherwise(F.lit(None).cast("timestamp"))
    )
