"""Queries that make and consolidate one-minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import bars, quality, ticks
from tickstream.plans.history import report_missing_columns, timed_rows
from tickstream.session import scratch_path
from tickstream.sources.catalog import HISTORY_LINES, load, topic_archive
from tickstream.sources.tables import Layout, read_table, replace_batch


def live_bar_export(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the live feed, exported as files that extend the history; returns the bars."""
    layout = Layout(scratch_path(spark, "live-bars"))
    rows = ticks.require_fields(quality.decode_ticks_with_arrival(topic_archive(spark, folder)))
    replace_batch(bars.tick_bars(ticks.valid_ticks(rows, finite_only=True)), layout.table("bars"))
    made = read_table(spark, layout.table("bars"))
    bars.export_bars(made, layout.table("export"))
    return made


def archive_minutes(lines: DataFrame, layout: Layout, **preferred: str) -> DataFrame:
    """Write the ``minute_archive`` table of all exports and return it.

    Times may also be epoch microseconds. Files whose header lacks a column
    are reported in ``missing_columns``. ``time``, ``price`` and ``volume``
    name the columns to prefer. A second run leaves the same rows.
    """
    report_missing_columns(lines, layout, **preferred)
    rows = timed_rows(lines, epoch_unit="auto_us", **preferred)
    replace_batch(bars.minute_archive(rows), layout.table("minute_archive"), layout.fmt)
    return read_table(lines.sparkSession, layout.table("minute_archive"), layout.fmt)


def history_minute_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per minute of the exported history."""
    return archive_minutes(load(spark, folder, HISTORY_LINES), Layout(scratch_path(spark, "minute-archive")))


def price_volatility_history(spark: SparkSession, folder: str) -> DataFrame:
    """Change, moving average and volatility for every minute of the exported history."""
    return bars.trailing_statistics(history_minute_archive(spark, folder))
