"""Exported one-minute bar files (CSV) as ticks.

Input is one row per text line: ``file_id``, ``line_no`` (1-based, line 1
is the header) and ``line``. Records split on commas; a double-quoted field
may hold commas and doubled quotes and is unquoted; a carriage return ending
a line belongs to the line break; blank lines are skipped; white space is
kept. Each file's header is parsed once, in a one-row-per-file table, and
joined back to its lines; nothing groups a whole file into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.json import encode_ticks

# Column names tried for each tick field when its preferred name is absent,
# in priority order, compared ignoring case.
TIME_ALIASES = ["Open time", "open_time", "timestamp", "time"]
PRICE_ALIASES = ["Close", "close", "price"]
VOLUME_ALIASES = ["Volume", "volume", "BaseVolume", "base_volume", "taker_buy_base_asset_volume"]

FIELDS = ("timestamp", "price", "volume")

# A comma and the field after it. A quote opens a field only at its start; an
# unclosed one runs to the end of the record.
_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^",][^,]*+|)'
_QUOTED = r'^"(?:[^"]++|"")*+"\z'
_QUOTED_PART = r'^"((?:[^"]++|"")*+)"?'
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def record_text(line: Column) -> Column:
    """The line without a carriage return that ends it."""
    return F.regexp_replace(line, "\r$", "")


def split_record(text: Column) -> Column:
    """CSV fields of one record, unquoted. Records without a double quote,
    the common case, split on plain commas; only quoted records pay for the
    quote-aware pattern."""

    def undoubled(part: Column) -> Column:
        return F.replace(part, F.lit('""'), F.lit('"'))

    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1)),
        lambda f: F.when(f.rlike(_QUOTED), undoubled(F.substring(f, F.lit(2), F.length(f) - 2)))
        # Text after the closing quote belongs to the field.
        .when(f.startswith('"'), F.concat(undoubled(F.regexp_extract(f, _QUOTED_PART, 1)), F.regexp_replace(f, _QUOTED_PART, "")))
        .otherwise(f),
    )
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ","))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id``, the header's ``header_no``, the parsed
    ``header``, and the header names a record map keeps (``map_keys``, a
    repeated name kept at its last position) with their positions
    (``map_pos``). Only line 1 of each file is read, by a filter that reaches
    the scan; the aggregate merges repeated rows. Everything that depends only
    on the header is computed here, once per file."""
    text = lines.where("line_no = 1").withColumn("_text", record_text(F.col("line")))
    heads = text.groupBy("file_id").agg(
        F.min("line_no").alias("header_no"),
        F.min_by("_text", "line_no").alias("_header_text"),
    ).select("file_id", "header_no", split_record(F.col("_header_text")).alias("header"))
    h = F.col("header")
    positions = F.filter(
        F.sequence(F.lit(0), F.size(h) - 1),
        lambda i: ~F.array_contains(F.slice(h, i + 2, F.size(h)), F.get(h, i)),
    )
    return heads.withColumn("map_pos", positions).withColumn(
        "map_keys", F.transform("map_pos", lambda i: F.get(h, i))
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id`` and its parsed ``header``."""
    return file_headers(lines).select("file_id", "header")


def _attach(lines: DataFrame, per_file: DataFrame) -> DataFrame:
    """Non-blank lines after each file's header, joined with the per-file
    table (one row per file; adaptive execution broadcasts it when small)."""
    data = lines.withColumn("_text", record_text(F.col("line"))).where(F.col("_text") != "")
    return (
        data.join(per_file, "file_id")
        .where(F.col("line_no") > F.col("header_no"))
        .withColumn("values", split_record(F.col("_text")))
    )


def records(lines: DataFrame) -> DataFrame:
    """Non-blank data records of every file with their header: ``file_id``,
    ``line_no``, ``line`` (as stored), ``header`` and ``values`` (arrays),
    and the per-file ``map_keys`` and ``map_pos``."""
    return _attach(lines, file_headers(lines)).select(
        "file_id", "line_no", "line", "header", "values", "map_keys", "map_pos"
    )


def fields_map(keys: Column, positions: Column, values: Column) -> Column:
    """Header name to field text, from the per-file ``map_keys`` and
    ``map_pos``: null where the record is short, extra fields dropped."""
    return F.map_from_arrays(keys, F.transform(positions, lambda i: F.get(values, i)))


def pick_column(header: Column, preferred: str, aliases: list[str]) -> Column:
    """The header name chosen for one field, or null.

    The preferred name wins on an exact, case-sensitive match. Otherwise the
    first alias, in order, equal to a header name ignoring case; of header
    names that differ only by case, the later one.
    """
    def equals_ignoring_case(alias):
        return lambda h: F.lower(h) == F.lit(alias.lower())

    per_alias = [F.get(F.reverse(F.filter(header, equals_ignoring_case(a))), 0) for a in aliases]
    return F.when(F.array_contains(header, F.lit(preferred)), F.lit(preferred)).otherwise(
        F.coalesce(*per_alias)
    )


def column_mapping(
    header_rows: DataFrame,
    time: str = "timestamp",
    price: str = "price",
    volume: str = "volume",
) -> DataFrame:
    """Per file: the chosen time, price and volume columns and the fields
    with no match (``missing``, in field order, empty when none)."""
    picked = header_rows.select(
        "*",
        pick_column(F.col("header"), time, TIME_ALIASES).alias("time_column"),
        pick_column(F.col("header"), price, PRICE_ALIASES).alias("price_column"),
        pick_column(F.col("header"), volume, VOLUME_ALIASES).alias("volume_column"),
    )
    missing = F.filter(
        F.array(
            *[
                F.when(F.col(c).isNull(), F.lit(name))
                for c, name in zip(("time_column", "price_column", "volume_column"), FIELDS)
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return picked.withColumn("missing", missing)


def to_double(text: Column) -> Column:
    """Number text as a double, or null when it is not a number.

    Accepts decimal text with optional sign, fraction and exponent, and
    ``nan``, ``inf`` or ``infinity`` in any case, all with surrounding white
    space; everything else, empty text included, is null.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    word = F.lower(F.regexp_replace(t, r"^[+-]", ""))
    negative = t.startswith("-")
    return (
        F.when(t.rlike(_DECIMAL), t.try_cast("double"))
        .when(word == "nan", F.lit(float("nan")))
        .when(word.isin("inf", "infinity"),
              F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def _position(header: Column, name: Column) -> Column:
    """1-based position of the last header entry equal to ``name``."""
    return F.size(header) - F.array_position(F.reverse(header), name) + 1


def typed_candidates(lines: DataFrame, few_files: bool = False, **preferred) -> DataFrame:
    """Records of files whose mapping misses no field, with raw field texts
    (``time_text``, ``price_text``, ``volume_text``) and converted numbers.
    With ``few_files``, the files' headers are broadcast whatever sizes are
    estimated; else Spark may choose to broadcast the lines."""
    mapping = column_mapping(file_headers(lines), **preferred).where(F.size("missing") == 0)
    joined = _attach(lines, F.broadcast(mapping) if few_files else mapping)
    h, v = F.col("header"), F.col("values")

    def field(col_name):
        return F.try_element_at(v, _position(h, F.col(col_name)).cast("int"))

    return joined.select(
        "file_id",
        "line_no",
        "line",
        field("time_column").alias("time_text"),
        field("price_column").alias("price_text"),
        field("volume_column").alias("volume_text"),
    ).withColumn("price", to_double(F.col("price_text"))).withColumn(
        "volume", to_double(F.col("volume_text"))
    )


def typed_rows(lines: DataFrame, few_files: bool = False, **preferred) -> DataFrame:
    """Typed ticks of history records: raw time text, price and volume as
    double. Records whose price or volume is absent or not a number are
    skipped. For ``few_files``, see :func:`typed_candidates`."""
    c = typed_candidates(lines, few_files, **preferred)
    return c.where(F.col("price").isNotNull() & F.col("volume").isNotNull()).select(
        "file_id", "line_no", F.col("time_text").alias("timestamp"), "price", "volume"
    )


def rejected_rows(lines: DataFrame, **preferred) -> DataFrame:
    """Records typed conversion skips, with the line as stored and the first
    field that failed (``price``, else ``volume``)."""
    c = typed_candidates(lines, **preferred)
    reason = F.when(F.col("price").isNull(), "price").when(F.col("volume").isNull(), "volume")
    return c.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line", "reason"
    )


def messages(lines: DataFrame, few_files: bool = False) -> DataFrame:
    """History ticks as JSON topic messages, each file's in line order.

    A task sends its rows one after the other, but tasks run side by side. So
    all lines of a file are in one task; it sorts them on disk if need be.
    For ``few_files``, see :func:`typed_candidates`.
    """
    typed = typed_rows(lines, few_files)
    return encode_ticks(typed, keep=["file_id", "line_no"]).repartition("file_id").sortWithinPartitions(
        "file_id", "line_no"
    )
