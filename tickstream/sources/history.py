"""Exported bar files on storage, read as numbered records.

Spark's text reader decompresses by file extension (``.gz`` and the other
Hadoop codecs), splits plain files into blocks and drops a byte-order mark at
the start of a file. Lines end with ``\\n`` or ``\\r\\n``.

Line numbers and open quotes depend on everything before a line, but no file
is gathered into one task for them. Each block is summed up in one row: how
many lines it has, and what it does to a quote that is open at its start. A
running sum over a file's blocks then gives what holds where a block begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.session import scratch_path

# A quoted field that is still open at the end of the line, after any number of whole fields.
_OPEN_QUOTE = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'
# Characters in a record of several lines, at most.
LONGEST_RECORD = 1_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Records of the CSV files under ``path`` (a file, folder or glob):
    ``file_id``, ``line_no`` (1-based per file), ``file_name`` and ``line``.

    See :func:`numbered_records`.
    """
    return numbered_records(_text(spark.read, path))


def stream_files(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """The lines of bar files as a stream; each micro-batch has whole files, for :func:`numbered_records`."""
    return _text(spark.readStream.option("maxFilesPerTrigger", files_per_batch), path)


def _text(reader, path: str) -> DataFrame:
    return reader.format("text").option("lineSep", "\n").load(path).select(
        F.make_valid_utf8("value").alias("line"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def numbered_records(text: DataFrame) -> DataFrame:
    """CSV records with their numbers, from the lines of bar files.

    A record is one line, or several where a quoted field holds line breaks;
    ``line`` then holds these too, and ``line_no`` counts its first line. A
    quote opens a field only at the field's start. If it stays open for more
    than ``LONGEST_RECORD`` characters, it is taken for a stray one, and the
    lines stay apart. Invalid UTF-8 is replaced. ``file_id`` is a hash of the
    file's path. The lines are stored in the scratch area first, since the
    header, the numbers and the rows all need them.
    """
    spark = text.sparkSession
    quoted = F.col("line").contains('"')
    path = scratch_path(spark, "bar-lines")
    text.select(
        "*",
        F.monotonically_increasing_id().alias("row_id"),
        # Whether a quote is open after the line, if none was before it, and if one was.
        (quoted & F.col("line").rlike(_OPEN_QUOTE)).alias("opens"),
        (~quoted | F.concat(F.lit('"'), "line").rlike(_OPEN_QUOTE)).alias("stays"),
    ).write.parquet(path)
    lines = _numbered(spark.read.parquet(path))
    whole = F.regexp_replace("line", "\r$", "").alias("line")
    if spark.read.parquet(path).where("opens").isEmpty():
        return lines.select("file_id", "line_no", "file_name", whole)

    members = lines.join(_members(lines), ["file_id", "line_no"], "left")
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = (
        members.where("record_no is not null")
        .groupBy("file_id", F.col("record_no").alias("line_no"), "file_name")
        .agg(F.array_join(F.transform(pieces, lambda x: x["line"]), "\n").alias("line"))
    )
    alone = members.where("record_no is null")
    return alone.unionByName(joined, allowMissingColumns=True).select("file_id", "line_no", "file_name", whole)


def _before(*within: str, order: str):
    return Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def _numbered(lines: DataFrame) -> DataFrame:
    """``lines`` with ``line_no``, from the number of lines in the blocks before."""
    blocks = lines.groupBy("file_id", "block").agg(F.count("*").alias("n"), F.min("row_id").alias("first_row"))
    earlier = F.coalesce(F.sum("n").over(_before("file_id", order="block")), F.lit(0))
    blocks = blocks.select("file_id", "block", (earlier - F.col("first_row") + 1).alias("shift"))
    return lines.join(blocks, ["file_id", "block"]).withColumn("line_no", F.col("row_id") + F.col("shift")).drop("shift")


def _open_before(rows: DataFrame, *within: str, order: str) -> DataFrame:
    """``rows`` with what is known of the quote before each one.

    ``sets`` is 1 or 0 where a row leaves a quote open or closed in any case,
    else null, and ``turns`` is 1 where it turns open into closed and closed
    into open. ``turned`` counts the turns before a row, and ``since`` is the
    last set state less the turns up to there, or null.
    """
    before = _before(*within, order=order)
    turned = rows.withColumn("turned", F.coalesce(F.sum("turns").over(before), F.lit(0)))
    return turned.withColumn("since", F.last(F.col("sets") - F.col("turned"), ignorenulls=True).over(before))


def _state(start: Column) -> Column:
    return F.pmod(F.coalesce("since", start) + F.col("turned"), F.lit(2))


def _members(lines: DataFrame) -> DataFrame:
    """``file_id``, ``line_no`` and ``record_no`` of the lines in records of several lines.

    ``record_no`` is the number of the record's first line. Only files in
    which some line leaves a quote open are looked through.
    """
    concerned = lines.where("opens").select("file_id").distinct()
    effects = lines.join(concerned, "file_id", "left_semi").select(
        "file_id",
        "block",
        "line_no",
        F.length("line").alias("size"),
        F.when(F.col("opens") == F.col("stays"), F.col("opens").cast("long")).alias("sets"),
        (F.col("opens") & ~F.col("stays")).cast("long").alias("turns"),
    )
    in_block = _open_before(effects, "file_id", "block", order="line_no")
    last_set = F.max(F.when(F.col("sets").isNotNull(), F.struct("line_no", (F.col("sets") - F.col("turned")).alias("since"))))
    blocks = in_block.groupBy("file_id", "block").agg(F.sum("turns").alias("all_turns"), last_set["since"].alias("last_set"))
    blocks = blocks.select(
        "file_id",
        "block",
        F.pmod(F.col("last_set") + F.col("all_turns"), F.lit(2)).alias("sets"),
        F.when(F.col("last_set").isNull(), F.col("all_turns")).otherwise(0).alias("turns"),
    )
    entered = _open_before(blocks, "file_id", order="block").select("file_id", "block", _state(F.lit(0)).alias("entry"))
    states = in_block.join(entered, ["file_id", "block"]).select(
        "file_id", "block", "line_no", "size", F.when(_state(F.col("entry")) == 0, F.col("line_no")).alias("starts")
    )
    # The last first line up to here: in this block, or else in the blocks before.
    so_far = Window.partitionBy("file_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    latest = states.groupBy("file_id", "block").agg(F.max("starts").alias("latest"))
    latest = latest.select("file_id", "block", F.max("latest").over(_before("file_id", order="block")).alias("earlier"))
    records = states.join(latest, ["file_id", "block"]).select(
        "file_id", "line_no", "size", F.coalesce(F.max("starts").over(so_far), "earlier").alias("record_no")
    )
    several = (
        records.groupBy("file_id", "record_no")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"))
        .where((F.col("n") > 1) & (F.col("size") <= LONGEST_RECORD))
    )
    return records.join(several, ["file_id", "record_no"], "left_semi").select("file_id", "line_no", "record_no")
