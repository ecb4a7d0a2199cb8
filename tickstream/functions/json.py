"""JSON codec of tick payloads, as column expressions.

Decoding follows the wire format of the topic: the payload is UTF-8 text
(invalid bytes replaced) holding one JSON object. Field names are matched
case-sensitively and other fields are ignored. ``timestamp`` keeps a JSON
string as is and a JSON number as its literal text; ``price`` and ``volume``
take JSON numbers only, including the bare literals ``NaN`` and
``Infinity``. Anything malformed yields nulls.

Spark's JSON reader does almost all of this. Three corrections, each guarded
so that the common row pays nothing but a cheap check, cover where it
differs: it renders a numeric time as a Java double (``1.7E9`` for
``1700000000.0``), it turns booleans, objects and arrays given for a string
field into their JSON text, and it reads the quoted strings ``"NaN"`` and
``"Infinity"`` as numbers.

That reader sets up a parser for every row, which takes most of the time.
Short objects without nested values, escapes or other special cases say the
same in one regular expression; only the rest go through the reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickstream.functions.fence import evaluate_once
from tickstream.schema import WIRE

_WIRE_FIELDS = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in WIRE.fields)

# A JSON number token, as the JSON grammar spells it.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def payload_text(value: Column) -> Column:
    """Binary payload as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


_STRING = r'"(?:[^"\\]++|\\.)*+"'

# A string, or an object or array that holds no other and is not the payload itself.
_INNERMOST = rf'(?s)({_STRING})|(?!^)[\[{{](?:[^\[\]{{}}"]++|{_STRING})*+[\]}}]'

# Everything before a field of an object without nested values.
_BEFORE = rf'(?s)^\{{(?:\s*{_STRING}\s*:\s*(?:[^\[\]{{}}",\s]++|{_STRING})?\s*,)*?\s*'


_SPACE = r"[ \t\n\r]*+"
_PLAIN = r'[^"\\\x00-\x1f]*+'
_UNSIGNED = r"(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"


def _once(name: str, value: str, seen: int) -> str:
    """A field that no earlier one repeats; the empty group numbered ``seen`` remembers it."""
    return rf'(?!\{seen})"{name}"{_SPACE}:{_SPACE}(?:{value}|null)()'


# A whole object with plain fields in any order. Its groups: 1 the time as text, after its opening
# quote, 2 the time as a number, 4 the price, 6 the volume. The reader turns "-0" into 0, so it gets signs.
_FLAT = (
    rf"^\{{{_SPACE}(?:(?:"
    + _once("timestamp", rf'("{_PLAIN})"|(-?{_UNSIGNED})', 3)
    + "|"
    + _once("price", f"({_UNSIGNED})", 5)
    + "|"
    + _once("volume", f"({_UNSIGNED})", 7)
    + rf'|"(?!(?:timestamp|price|volume)"){_PLAIN}"{_SPACE}:{_SPACE}(?:"{_PLAIN}"|-?{_UNSIGNED}|true|false|null)'
    + rf'){_SPACE}(?:,{_SPACE}(?=")|(?=\}})))*+\}}{_SPACE}\z'
)
_MARK = "\x01"


def _flat_tokens(text: Column) -> Column:
    """The tokens of time, price and volume of a short flat object, each after a mark; other texts as they are."""
    tokens = F.regexp_replace(text, _FLAT, f"{_MARK}$1$2{_MARK}$4{_MARK}$6")
    return F.when(text.startswith("{") & (F.length(text) < 1000), tokens)


def _without_nested(text: Column) -> Column:
    """A JSON object's text with nothing in place of its nested values, however deep."""
    text = F.ltrim(text, F.lit(" \t\n\r"))
    unopened = F.replace(F.replace(text, F.lit("["), F.lit("")), F.lit("{"), F.lit(""))
    inner = F.length(text) - F.length(unopened) - 1
    # Each pass takes the innermost values out, so their number is always enough.
    emptied = F.aggregate(F.sequence(F.lit(1), inner), text, lambda t, _: F.regexp_replace(t, _INNERMOST, "$1"))
    return F.when(inner > 0, emptied).otherwise(text)


def _raw_token(text: Column, field: str, string: str = '"') -> Column:
    """Raw value token of a top-level ``field`` of the JSON text: a number, a
    literal, an opening quote, or ``[`` for any object or array; empty when the
    field is absent. ``field`` and ``string``, what to take of a string, are
    patterns."""
    pattern = _BEFORE + r'"' + field + r'"\s*(:\s*(?:' + _NUMBER + r"|true|false|null|NaN|-?Infinity|(?=[,}])|" + string + "))"
    found = F.regexp_extract(_without_nested(text), pattern, 1)
    # The search stands in the expression only once, as each mention would run it again.
    return F.regexp_replace(F.regexp_replace(found, r"^:\s*\z", "["), r"^:\s*", "")


def _is_respelled(parsed: Column) -> Column:
    """Whether Spark may have written the decoded time text otherwise than the payload does.

    Spark renders a JSON integer exactly (but "-0" as "0") and a fraction or
    exponent as a Java double; only those, and non-string values, can differ
    from the literal. Date-time texts never do.
    """
    return parsed.rlike(r"^-?[0-9]++[.eE][0-9.eE+-]*$") | parsed.isin("true", "false", "0") | parsed.rlike(r"^[\[{]")


def _time_text(parsed: Column, token: Column) -> Column:
    """Correct the decoded time text by its raw ``token``, which is null where none is needed:
    a JSON number keeps its literal spelling, and booleans, objects and arrays give null."""
    is_number = token.rlike("^" + _NUMBER + "$")
    same_number = is_number & (token.try_cast("double") == parsed.try_cast("double"))
    non_string = token.isin("true", "false", "[")
    return (
        F.when(same_number, token)
        .when(non_string & ~parsed.rlike(r"^-?[0-9]"), F.lit(None).cast("string"))
        .otherwise(parsed)
    )


def _number_field(parsed: Column, text: Column, field: str) -> Column:
    """Null a non-finite value that came from a quoted string (``"NaN"``)."""
    non_finite = F.isnan(parsed) | (F.abs(parsed) == F.lit(float("inf")))
    quoted = _raw_token(text, field) == '"'
    return F.when(parsed.isNotNull() & non_finite & quoted, F.lit(None).cast("double")).otherwise(
        parsed
    )


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _read_object(text: Column) -> Column:
    """Wire fields of any JSON text, and ``whole``, whether it is one JSON object; null for null.

    Spark's parser stops at the end of the first value and ignores the rest.
    Here the text stands in an array before an end marker, so that it must be
    one whole value. The marker holds the text's own hash, so no text can
    bring a marker along.
    """
    marked = F.concat(F.lit("["), text, F.lit(',{"end of text":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    values = F.from_json(marked, f"array<struct<{_WIRE_FIELDS},`end of text`:long>>", {"allowSingleQuotes": "false"})

    def judge(values: Column) -> Column:
        ended = (F.size(values) == 2) & (F.get(values, F.lit(1))["end of text"] == F.xxhash64(text))
        whole = F.coalesce(ended & text.rlike(r"^\s*\{"), F.lit(False))
        return F.struct(whole.alias("whole"), F.when(whole, F.get(values, F.lit(0))).alias("first"))

    def correct(read: Column) -> Column:
        first = read["first"]
        # The token takes a search through the text, so it is looked up once, and only where it is needed.
        token = F.when(_is_respelled(first["timestamp"]), _raw_token(text, "timestamp"))
        return F.struct(
            read["whole"].alias("whole"),
            _bind(token, lambda t: _time_text(first["timestamp"], t)).alias("timestamp"),
            _number_field(first["price"], text, "price").alias("price"),
            _number_field(first["volume"], text, "volume").alias("volume"),
        )

    return F.when(text.isNotNull(), _bind(_bind(values, judge), correct))


def decode_ticks(df, column: str = "value", keep: list[str] | None = None, is_object: str | None = None):
    """Decode the JSON payload in ``column`` into ``timestamp``, ``price`` and
    ``volume``; the payload column itself is dropped unless kept.

    ``keep`` lists input columns carried through (for example the record's
    partition and offset); by default none are kept. ``is_object`` names a
    boolean column to add, true where the payload is one JSON object. The
    payload is parsed once per row, however many later expressions use the
    fields.
    """
    keep = list(keep or [])
    texts = evaluate_once(df, keep, _text=payload_text(F.col(column)))
    matched = evaluate_once(texts, keep + ["_text"], _found=_flat_tokens(F.col("_text")))
    is_flat = F.coalesce(F.startswith("_found", F.lit(_MARK)), F.lit(False))
    tokens = F.when(is_flat, F.split("_found", _MARK))
    read = evaluate_once(matched, keep, _flat=tokens, _read=_read_object(F.when(~is_flat, F.col("_text"))))
    is_flat = F.col("_flat").isNotNull()
    time, price, volume = (F.get("_flat", F.lit(i)) for i in (1, 2, 3))
    time = F.when(time.startswith('"'), F.substring(time, 2, 1000)).when(time != "", time)
    flag = {is_object: is_flat | F.coalesce(F.col("_read.whole"), F.lit(False))} if is_object else {}
    return evaluate_once(
        read,
        keep,
        timestamp=F.when(is_flat, time).otherwise(F.col("_read.timestamp")),
        price=F.when(is_flat, price.try_cast("double")).otherwise(F.col("_read.price")),
        volume=F.when(is_flat, volume.try_cast("double")).otherwise(F.col("_read.volume")),
        **flag,
    )


def lenient_token(text: Column, field: str) -> Column:
    """The value of a JSON object's field as it is spelled, strings with their quotes.

    If the object lacks ``field``, a name that equals it ignoring case stands in.
    """
    exact = _raw_token(text, field, _STRING)
    return F.when(exact != "", exact).otherwise(_raw_token(text, f"(?i:{field})", _STRING))


def token_text(token: Column) -> Column:
    """A string's characters, or a number or number literal as it is spelled; null for anything else."""
    unquoted = F.from_json(F.concat(F.lit('{"x":'), token, F.lit("}")), "x string")["x"]
    plain = F.when(token.rlike(f"^(?:{_NUMBER}|NaN|-?Infinity)$"), token)
    return F.when(token.startswith('"'), unquoted).otherwise(plain)


def json_number(x: Column) -> Column:
    """JSON text of a double: NaN and the infinities as bare literals, null as
    ``null``. Spark's own JSON writer quotes the non-finite values."""
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(float("inf")), F.lit("Infinity"))
        .when(x == F.lit(float("-inf")), F.lit("-Infinity"))
        .otherwise(x.cast("string"))
    )


def encode_ticks(df, keep: list[str] | None = None):
    """Serialise ``timestamp``, ``price`` and ``volume`` into a UTF-8 JSON
    ``value`` column that :func:`decode_ticks` reads back exactly.

    ``timestamp`` is written as a JSON string (escaped by Spark's JSON writer),
    the numbers by :func:`json_number`.
    """
    keep = list(keep or [])
    head = F.to_json(
        F.struct(F.col("timestamp").cast("string").alias("timestamp")),
        {"ignoreNullFields": "false"},
    )
    payload = F.concat(
        F.expr("substring(_head, 1, length(_head) - 1)"),
        F.lit(',"price":'),
        json_number(F.col("price").cast("double")),
        F.lit(',"volume":'),
        json_number(F.col("volume").cast("double")),
        F.lit("}"),
    )
    return df.withColumn("_head", head).select(*keep, F.encode(payload, "UTF-8").alias("value"))
