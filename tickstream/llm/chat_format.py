"""Conversations as training text, in windows that fit a model's context.

Every turn is written between two control strings, and a conversation longer
than the token budget is cut into windows between turns. A window starts with
the conversation's system turn and the last turns of the window before it, up
to a number of tokens; its other turns are new. Prefix sums of the turns'
tokens tell where a window ends and how far its history goes back. Loss spans
mark the texts of the assistant's new turns, so that a repeated turn is
context, not a target, and every target is learned once.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote_plus

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickstream.llm.text import limit_batches

END = "\n</turn>\n"
TURN = re.compile(r"<turn ([^>\n]*)>\n(.*?)\n</turn>\n", re.DOTALL)
# Characters of formatted text after which a worker passes its windows on.
BATCH_CHARS = 1 << 22

WINDOW = pa.schema(
    {
        "window": pa.int32(),
        "n_turns": pa.int32(),
        "n_repeated": pa.int32(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)
DIGEST = pa.schema(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def escape(text: Column) -> Column:
    r"""``text`` with a backslash put into everything that looks like a control string.

    ``<turn`` becomes ``<\turn`` and ``<\turn`` becomes ``<\\turn``, so taking
    one backslash away gives the text back; other text stays as it is.
    """
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*/?turn)", r"<\1", text)


@dataclass(frozen=True)
class Turn:
    """A turn as it is written, with its number of tokens and that of all turns before it."""

    text: str
    loss: tuple[int, int] | None  # where the target lies in the text
    tokens: int
    before: int


def _in_order(rows: Iterable[dict]) -> Iterator[Turn]:
    """The turns of one conversation with the prefix sums of their tokens."""
    before = 0
    for row in rows:
        start = row["written"].index("\n") + 1
        loss = (start, len(row["written"]) - len(END)) if row["role"] == "assistant" else None
        yield Turn(row["written"], loss, row["tokens"], before)
        before += row["tokens"]


def cut(turns: Iterable[Turn], has_system: bool, budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows of one conversation, each with the number of repeated turns at its front."""
    turns = iter(turns)
    window, repeated = [next(turns)], 0
    always = window[: int(has_system)]
    kept = sum(t.tokens for t in always)
    size = window[0].tokens
    for turn in turns:
        if size + turn.tokens > budget:
            yield window, repeated
            since = turn.before - min(history, budget - kept - turn.tokens)
            window = always + [t for t in window[len(always) :] if t.before >= since]
            repeated = len(window)
            size = sum(t.tokens for t in window)
        window = [*window, turn]
        size += turn.tokens
    yield window, repeated


def _as_row(number: int, window: list[Turn], repeated: int) -> dict:
    starts = itertools.accumulate((len(t.text) for t in window), initial=0)
    return {
        "window": number,
        "n_turns": len(window),
        "n_repeated": repeated,
        "n_tokens": sum(t.tokens for t in window),
        "text": "".join(t.text for t in window),
        "loss": [
            {"start": at + t.loss[0], "end": at + t.loss[1]}
            for i, (t, at) in enumerate(zip(window, starts))
            if t.loss and i >= repeated
        ],
    }


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    found = Tokenizer.from_str(definition)
    found.no_truncation()
    found.no_padding()
    return found


def format_chats(turns: DataFrame, tokenizer_file: str, budget: int = 2048, history: int = 512) -> DataFrame:
    """The windows of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returned are ``conv_id``, ``window`` (from 0), ``n_turns``, the first
    ``n_repeated`` of which stand in earlier windows too, ``n_tokens``,
    ``text``, and ``loss``: start and end of each target in ``text``, in
    characters. ``read_turns`` reads such a text back.

    A turn is never cut. One that leaves no room for history gets none, and
    one that exceeds the budget with the system turn gives a window that does.
    A null role or text counts as empty, turns with equal numbers are ordered
    by role and text, a null number comes first, and repeated rows are repeated
    turns. Rows without ``conv_id`` form one conversation. An empty table has no
    windows, and other columns are ignored.

    A conversation streams through one task, whose worker holds one window at
    a time, however long the conversation is. Its windows follow each other in
    one partition.
    """
    spark = turns.sparkSession
    limit_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())  # a few megabytes, whatever the data

    @F.pandas_udf("long")
    def count_tokens(texts: pd.Series) -> pd.Series:
        encoded = _tokenizer(definition.value).encode_batch_fast(list(texts), add_special_tokens=False)
        return pd.Series([len(x) for x in encoded])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            break
        else:
            return
        schema = pa.schema([first.schema.field("conv_id"), *WINDOW])
        rows = (row for batch in itertools.chain([first], batches) for row in batch.to_pylist())
        done, chars = [], 0
        for conversation, own in itertools.groupby(rows, key=lambda row: row["conv_id"]):
            opening = next(own)
            found = cut(_in_order(itertools.chain([opening], own)), opening["role"] == "system", budget, history)
            for number, (window, repeated) in enumerate(found):
                done.append({"conv_id": conversation, **_as_row(number, window, repeated)})
                chars += len(done[-1]["text"])
                if chars > BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done, chars = [], 0
        yield pa.RecordBatch.from_pylist(done, schema)

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    written = F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">\n"), escape(text), F.lit(END))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    in_order = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id").sortWithinPartitions(*order)
    counted = in_order.select("conv_id", "role", written.alias("written")).withColumn("tokens", count_tokens("written"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return counted.mapInArrow(
        windows,
        f"conv_id {kind}, window int, n_turns int, n_repeated int, n_tokens long, text string, "
        "loss array<struct<start:int,end:int>>",
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a window's text."""
    return [(unquote_plus(role), unescape(own)) for role, own in TURN.findall(text)]


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first in batches:
        break
    else:
        return
    schema = pa.schema([first.schema.field("conv_id"), *DIGEST])
    rows = (row for batch in itertools.chain([first], batches) for row in batch.to_pylist())
    done = []
    for conversation, windows in itertools.groupby(rows, key=lambda row: row["conv_id"]):
        turns, targets = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for window in windows:
            chars += len(window["text"])
            for role, text in read_turns(window["text"])[window["n_repeated"] :]:
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in window["loss"]:
                target = unescape(window["text"][span["start"] : span["end"]])
                targets.update(target.encode())
                loss_chars += len(target)
        values = (conversation, n_turns, turns.hexdigest(), loss_chars, targets.hexdigest(), chars)
        done.append(dict(zip(schema.names, values)))
        if len(done) == 10_000:
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
    yield pa.RecordBatch.from_pylist(done, schema)


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of :func:`format_chats` hold, one row for each conversation.

    ``turns_sha256`` covers role and text of all turns without the repeated
    ones, each followed by a line feed, and ``loss_sha256`` all targets
    without anything between them.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()
    return windows.select("conv_id", "n_repeated", "text", "loss").mapInArrow(
        _read_back,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
