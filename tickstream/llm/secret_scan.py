"""Search for secrets in text: known forms, and strings too random to be words.

Known forms are assignments to names such as ``password``, access key ids and
long hexadecimal strings. For anything else, a window slides over every long
string and the Shannon entropy of its characters is held against a threshold
for the window's character class; the counts change by one character in and
one out, so a string costs one pass. Values on the allow-list, such as UUIDs
and examples, are not reported for their entropy; the name before an equals
sign does not put its value on the list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.text import limit_batches

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Least entropy of a window in bits, by its characters. Windows of letters
# only, or with few digits, are mostly words or names and must reach more.
THRESHOLDS = {"hex": 3.1, "lower": 3.6, "mixed": 3.7, "letters": 3.8}
LEAST_DIGITS = 3

# Strings that look random but give nothing away.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?i:.*(example|sample|placeholder|changeme|xxxx).*)"
    r"|.*(0123456789|1234567890|abcdefghij|ABCDEFGHIJ).*"
)

# x * log2(x), for character counts in a window.
_PARTS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def _character_class(digits: int, hexadecimal: int, upper: int, lower: int) -> str | None:
    if digits < LEAST_DIGITS:
        return "letters" if upper or lower else None
    if hexadecimal == WINDOW:
        return "hex"
    if upper and lower:
        return "mixed"
    return "lower" if upper or lower else None


def random_parts(string: str) -> Iterator[tuple[int, int]]:
    """Stretches of ``string`` covered by windows whose entropy reaches their threshold."""
    counts: dict[str, int] = {}
    parts, digits, hexadecimal, upper, lower = 0.0, 0, 0, 0, 0
    start = end = None
    for at, new in enumerate(string):
        gone = string[at - WINDOW] if at >= WINDOW else None
        for character, step in ((gone, -1), (new, 1)):
            if character is None:
                continue
            n = counts.get(character, 0)
            counts[character] = n + step
            parts += _PARTS[n + step] - _PARTS[n]
            digits += step * character.isdigit()
            hexadecimal += step * (character in "0123456789abcdefABCDEF")
            upper += step * character.isupper()
            lower += step * character.islower()
        if at < WINDOW - 1:
            continue
        entropy = math.log2(WINDOW) - parts / WINDOW
        kind = _character_class(digits, hexadecimal, upper, lower)
        if kind and entropy >= THRESHOLDS[kind]:
            if end is not None and at + 1 - WINDOW > end:
                yield start, end
                start = None
            start, end = (at + 1 - WINDOW if start is None else start), at + 1
    if start is not None:
        yield start, end


def _unknown_part(string: str) -> str:
    """``string`` without values on the allow-list at its end; a value follows an equals sign or is the whole."""
    while True:
        names, _, value = string.rstrip("=").rpartition("=")
        if not ALLOWED.fullmatch(value):
            return string
        string = names


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a text, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        found += [("entropy", m.start() + a, m.start() + b) for a, b in random_parts(_unknown_part(m[0]))]
    kinds = ["assign", "access", "hex", "entropy"]
    return sorted(found, key=lambda x: (x[1], kinds.index(x[0])))


def find_secrets(text: Column) -> Column:
    """Kind, start and end (in characters, end exclusive) of every secret in a text.

    Null and empty texts give an empty array. Kinds overlap where a string
    has several forms.
    """


    limit_batches(SparkSession.active())

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)])

    return spans(F.coalesce(text, F.lit("")))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by its kind in brackets."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(_redacted)

    return docs.withColumn(text, F.when(F.col(text).isNotNull(), cleaned(F.coalesce(F.col(text), F.lit("")))))


def _redacted(text: str) -> str:
    out, at = [], 0
    for kind, start, end in secret_spans(text):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
