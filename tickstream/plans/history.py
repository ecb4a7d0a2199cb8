"""Queries and jobs over exported bar files: the CSV scan, the column
mapping, typed rows and rejects, replay onto the topic, and the backfill of
history through the layer rules into a layout of its own."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions.event_time import event_time
from tickstream.functions.fence import evaluate_once
from tickstream.operators import history, ticks
from tickstream.operators.aggregate import summarize
from tickstream.session import scratch_path
from tickstream.sources.catalog import HISTORY_LINES, load, topic_archive
from tickstream.sources.history import read_lines
from tickstream.sources.tables import Layout, read_table, replace_batch
from tickstream.schema import BRONZE, GOLD, SILVER

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, HISTORY_LINES).select("file_id", "line_no", "line")


def csv_history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Data records of every file as a map from header name to field text."""
    recs = history.records(_lines(spark, folder))
    fields = history.fields_map(F.col("map_keys"), F.col("map_pos"), F.col("values"))
    return recs.select("file_id", "line_no", fields.alias("fields"))


def csv_column_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: the header names chosen for time, price and volume, and the
    fields with no match."""
    mapping = history.column_mapping(history.headers(_lines(spark, folder)))
    return mapping.select("file_id", "time_column", "price_column", "volume_column", "missing")


def csv_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ticks of the history records."""
    return history.typed_rows(_lines(spark, folder))


def history_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """History records that typed conversion skips, with the failing field,
    written to a side table and read back."""
    layout = Layout(scratch_path(spark, "history-rejected"))
    replace_batch(history.rejected_rows(_lines(spark, folder)), layout.table("rejected"), layout.fmt)
    return read_table(spark, layout.table("rejected"), layout.fmt)


def history_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The messages a replay of the history puts on the topic (publish them
    with :func:`tickstream.sources.topic.write_topic`)."""
    return history.messages(_lines(spark, folder))


def timed_rows(lines: DataFrame, epoch_unit: str = "auto", **preferred: str) -> DataFrame:
    """Typed history ticks with their event time, parsed once per row."""
    typed = history.typed_rows(lines, **preferred)
    return evaluate_once(typed, typed.columns, event_time=event_time(F.col("timestamp"), epoch_unit))


def history_silver(lines: DataFrame) -> DataFrame:
    """History ticks through the bronze and silver rules, without the
    de-duplication: complete, timed and valid rows."""
    return ticks.valid_ticks(ticks.require_fields(timed_rows(lines))).select(
        "timestamp", "price", "volume", "event_time"
    )


def report_missing_columns(lines: DataFrame, layout: Layout, **preferred: str) -> DataFrame:
    """Write and return the table ``missing_columns``: files whose header lacks a field."""
    mapping = history.column_mapping(history.headers(lines), **preferred)
    missing = mapping.where(F.size("missing") > 0).select("file_id", "header", "missing")
    replace_batch(missing, layout.table("missing_columns"), layout.fmt)
    report = read_table(lines.sparkSession, layout.table("missing_columns"), layout.fmt)
    lacking = report.count()
    if lacking:
        log.warning("%d history files lack a column; see %s", lacking, layout.table("missing_columns"))
    return report


def backfill(spark: SparkSession, lines: DataFrame, layout: Layout, clock=None, **preferred: str) -> DataFrame:
    """Load history into its own layout: bronze, silver and gold tables, plus
    a ``missing_columns`` report of files whose header lacks a field.

    There is no lateness cut-off: out-of-order bars are all kept. Bars
    repeated within or across files count once in silver. The tables are
    built anew each time, so a second run leaves the same rows. ``time``,
    ``price`` and ``volume`` name the columns to prefer in files with unusual
    headers. Returns the missing-columns report.
    """
    report = report_missing_columns(lines, layout, **preferred)
    bronze_rows = ticks.stamp_ingest(
        ticks.require_fields(timed_rows(lines, **preferred)).select("timestamp", "price", "volume", "event_time"), clock
    )
    replace_batch(bronze_rows, layout.table("bronze"), layout.fmt)
    bronze = read_table(spark, layout.table("bronze"), layout.fmt, BRONZE)
    replace_batch(ticks.silver(bronze), layout.table("silver"), layout.fmt)
    silver = read_table(spark, layout.table("silver"), layout.fmt, SILVER)
    replace_batch(summarize(silver), layout.table("gold"), layout.fmt)
    return report


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the history into a fresh layout; return its gold table."""
    layout = Layout(scratch_path(spark, "history"))
    backfill(spark, _lines(spark, folder), layout)
    return read_table(spark, layout.table("gold"), layout.fmt, GOLD)


def history_and_live_gold(spark: SparkSession, folder: str) -> DataFrame:
    """One gold table over history and the live feed; a tick present in both
    counts once."""
    live = ticks.valid_ticks(
        ticks.require_fields(ticks.decode_records(topic_archive(spark, folder), keep=[]))
    )
    pooled = live.unionByName(history_silver(_lines(spark, folder)))
    return summarize(ticks.dedupe(pooled))


def backfill_files(spark: SparkSession, path: str, layout: Layout, clock=None, **preferred: str) -> DataFrame:
    """Backfill bar files stored under ``path`` (plain or gzip, chosen by file
    extension) into ``layout``, as :func:`backfill` does; returns its report."""
    return backfill(spark, read_lines(spark, path), layout, clock, **preferred)


# Expected-result SQL (DuckDB dialect) for the column mapping over the view
# history_lines. It splits the header on plain commas, so it states the
# result for headers without quoted fields.
COLUMN_MAPPING_SQL = """
WITH h AS (
  SELECT file_id, string_split(regexp_replace(line, '\\r$', ''), ',') AS header
  FROM history_lines
  WHERE line_no = 1),
p AS (
  SELECT file_id,
    CASE WHEN list_contains(header, 'timestamp') THEN 'timestamp' ELSE coalesce(
      list_filter(header, lambda x: lower(x) = 'open time')[-1],
      list_filter(header, lambda x: lower(x) = 'open_time')[-1],
      list_filter(header, lambda x: lower(x) = 'timestamp')[-1],
      list_filter(header, lambda x: lower(x) = 'time')[-1]) END AS time_column,
    CASE WHEN list_contains(header, 'price') THEN 'price' ELSE coalesce(
      list_filter(header, lambda x: lower(x) = 'close')[-1],
      list_filter(header, lambda x: lower(x) = 'price')[-1]) END AS price_column,
    CASE WHEN list_contains(header, 'volume') THEN 'volume' ELSE coalesce(
      list_filter(header, lambda x: lower(x) = 'volume')[-1],
      list_filter(header, lambda x: lower(x) = 'basevolume')[-1],
      list_filter(header, lambda x: lower(x) = 'base_volume')[-1],
      list_filter(header, lambda x: lower(x) = 'taker_buy_base_asset_volume')[-1]) END AS volume_column
  FROM h)
SELECT file_id, time_column, price_column, volume_column,
       list_filter([CASE WHEN time_column IS NULL THEN 'timestamp' END,
                    CASE WHEN price_column IS NULL THEN 'price' END,
                    CASE WHEN volume_column IS NULL THEN 'volume' END], lambda x: x IS NOT NULL) AS missing
FROM p
"""


# Expected-result SQL (DuckDB dialect) for typed rows and rejected rows over
# the view history_lines. Records split on plain commas and lose enclosing
# quotes, so it states the result for files whose fields hold no commas.
_TYPED_CANDIDATES_SQL = """
WITH lines AS (
  SELECT file_id, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM history_lines),
split AS (
  SELECT file_id, line_no, line, text,
         list_transform(string_split(text, ','), lambda f:
           CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)
           AS fields
  FROM lines),
mapping AS (
  SELECT file_id, fields AS header,
    CASE WHEN list_contains(fields, 'timestamp') THEN 'timestamp' ELSE coalesce(
      list_filter(fields, lambda x: lower(x) = 'open time')[-1],
      list_filter(fields, lambda x: lower(x) = 'open_time')[-1],
      list_filter(fields, lambda x: lower(x) = 'timestamp')[-1],
      list_filter(fields, lambda x: lower(x) = 'time')[-1]) END AS t,
    CASE WHEN list_contains(fields, 'price') THEN 'price' ELSE coalesce(
      list_filter(fields, lambda x: lower(x) = 'close')[-1],
      list_filter(fields, lambda x: lower(x) = 'price')[-1]) END AS p,
    CASE WHEN list_contains(fields, 'volume') THEN 'volume' ELSE coalesce(
      list_filter(fields, lambda x: lower(x) = 'volume')[-1],
      list_filter(fields, lambda x: lower(x) = 'basevolume')[-1],
      list_filter(fields, lambda x: lower(x) = 'base_volume')[-1],
      list_filter(fields, lambda x: lower(x) = 'taker_buy_base_asset_volume')[-1]) END AS v
  FROM split WHERE line_no = 1),
recs AS (
  SELECT s.file_id, s.line_no, s.line,
         s.fields[len(m.header) - list_position(list_reverse(m.header), m.t) + 1] AS time_text,
         s.fields[len(m.header) - list_position(list_reverse(m.header), m.p) + 1] AS price_text,
         s.fields[len(m.header) - list_position(list_reverse(m.header), m.v) + 1] AS volume_text
  FROM split s JOIN mapping m ON s.file_id = m.file_id
  WHERE s.line_no > 1 AND s.text <> ''
    AND m.t IS NOT NULL AND m.p IS NOT NULL AND m.v IS NOT NULL),
trimmed AS (
  SELECT *, regexp_replace(price_text, '^\\s+|\\s+$', '', 'g') AS pt,
            regexp_replace(volume_text, '^\\s+|\\s+$', '', 'g') AS vt
  FROM recs),
typed AS (
  SELECT file_id, line_no, line, time_text,
    CASE WHEN regexp_full_match(pt, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(pt AS DOUBLE)
         WHEN lower(regexp_replace(pt, '^[+-]', '')) = 'nan' THEN 'NaN'::DOUBLE
         WHEN lower(regexp_replace(pt, '^[+-]', '')) IN ('inf', 'infinity')
           THEN CASE WHEN pt LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
    END AS price,
    CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(vt AS DOUBLE)
         WHEN lower(regexp_replace(vt, '^[+-]', '')) = 'nan' THEN 'NaN'::DOUBLE
         WHEN lower(regexp_replace(vt, '^[+-]', '')) IN ('inf', 'infinity')
           THEN CASE WHEN vt LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END
    END AS volume
  FROM trimmed)
"""

TYPED_ROWS_SQL = _TYPED_CANDIDATES_SQL + """
SELECT file_id, line_no, time_text AS "timestamp", price, volume
FROM typed
WHERE price IS NOT NULL AND volume IS NOT NULL
"""

REJECTED_ROWS_SQL = _TYPED_CANDIDATES_SQL + """
SELECT file_id, line_no, line, CASE WHEN price IS NULL THEN 'price' ELSE 'volume' END AS reason
FROM typed
WHERE price IS NULL OR volume IS NULL
"""

# The records of every file as header-name maps, split as above.
HISTORY_SCAN_SQL = """
WITH lines AS (
  SELECT file_id, line_no, regexp_replace(line, '\\r$', '') AS text FROM history_lines),
split AS (
  SELECT file_id, line_no, text,
         list_transform(string_split(text, ','), lambda f:
           CASE WHEN length(f) >= 2 AND f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)
           AS fields
  FROM lines),
heads AS (
  SELECT file_id, fields AS header,
         list_filter(range(1, len(fields) + 1),
                     lambda i: NOT list_contains(fields[i + 1:], fields[i])) AS keep
  FROM split WHERE line_no = 1)
SELECT s.file_id, s.line_no,
       map(list_transform(h.keep, lambda i: h.header[i]),
           list_transform(h.keep, lambda i: s.fields[i])) AS fields
FROM split s JOIN heads h ON s.file_id = h.file_id
WHERE s.line_no > 1 AND s.text <> ''
"""
