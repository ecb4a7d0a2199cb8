"""Removal of personal data, and of words that give it away.

E-mail and IP addresses, card and phone numbers are protected entities. A word
can reveal one as well: if most lines with the word also hold the same
address, hiding only the address hides little. How much a word reveals is
measured on the whole corpus: the pointwise mutual information of word and
entity, as a share of the information in the entity itself. At 1 the word
never stands without the entity. Words above a threshold are treated as
personal data too.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.fence import evaluate_once
from tickstream.llm.text import broadcast_up_to, fold_case, stored

# Equal to the plain patterns, but never reading a character again and again:
# quantifiers keep what they took, and a match starts where a run or the
# search after the last match starts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = [*PATTERNS, "term"]

BROADCAST_ROWS = 500_000
SPAN = "array<struct<start:int,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _valid_spans(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def of_kind(kind: str) -> Column:
    """The spans in the column of one kind, as kind, start, end and value."""
    return F.transform(
        kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"])
    )


def _located(matches: Column, gaps: Column) -> Column:
    """Start, end and value of each match, from the matches and the text between them."""
    start = F.struct(F.array().cast(SPAN).alias("spans"), F.lit(0).alias("at"))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["gap"])
        end = at + F.length(pair["match"])
        span = F.struct(at.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(F.array_append(state["spans"], span).alias("spans"), end.alias("at"))

    pairs = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def _find(df: DataFrame, patterns: dict[str, Column]) -> DataFrame:
    """``df`` with one array of spans per kind, for the matches in its column ``text``."""
    none = F.array().cast("array<string>")
    for kind, pattern in patterns.items():
        kept = df.columns
        df = evaluate_once(df, kept, _matches=F.coalesce(F.regexp_extract_all("text", pattern, F.lit(0)), none))
        gaps = F.when(F.size("_matches") > 0, F.split("text", pattern, -1)).otherwise(none)
        df = evaluate_once(df, [*kept, "_matches"], _gaps=gaps)
        df = evaluate_once(df, kept, **{kind: _valid_spans(kind, _located(F.col("_matches"), F.col("_gaps")))})
    return df


def _entities(df: DataFrame) -> DataFrame:
    return _find(df, {kind: F.lit(pattern) for kind, pattern in PATTERNS.items()})


def _terms(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(fold_case(text), r"[^\p{L}\p{N}]+"), ""))


def revealing_terms(texts: DataFrame, threshold: float, support: int) -> DataFrame:
    """``term`` and ``disclosure`` of all words that reveal an entity in ``texts.text``.

    Counts are of distinct lines, so copied texts add nothing. A word must
    share ``support`` lines with the entity before it is judged.
    """
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text <> ''")
    # Every pattern needs a digit or an @; the rest of the lines can't hold an entity.
    found = _entities(lines.where(F.col("text").rlike("[0-9@]")))
    spans = F.flatten(F.array(*map(of_kind, PATTERNS)))
    # The parts of an address are no words of their own.
    around = F.aggregate(spans, F.col("text"), lambda text, s: F.replace(text, s["value"], F.lit(" ")))
    values = F.transform(
        spans, lambda s: F.xxhash64(s["kind"], fold_case(s["value"]))
    )
    entity_lines = stored(
        evaluate_once(found, ["text"], entities=F.array_distinct(values), terms=_terms(around))
        .where(F.size("entities") > 0)
        .select(F.xxhash64("text").alias("line"), "entities", "terms")
        .dropDuplicates(["line"]),
        "entity-lines",
    )
    with_entity = entity_lines.select("terms", F.explode("entities").alias("entity"))
    entities = with_entity.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= support)
    pairs = stored(
        with_entity.join(entities, "entity")
        .select("entity", "n_entity", F.explode("terms").alias("term"))
        .where(F.col("term").rlike(r"\p{L}"))
        .groupBy("entity", "n_entity", "term")
        .agg(F.count("*").alias("n_both"))
        .where(F.col("n_both") >= support),
        "pairs",
    )
    all_lines = lines.select(F.xxhash64("text").alias("line"), "text")
    total = all_lines.agg(F.approx_count_distinct("line", 0.01)).first()[0]
    information = F.log2(F.greatest(F.lit(float(total)), F.col("n_entity") + 1) / F.col("n_entity"))

    def disclosure(n_term: str) -> Column:
        return (information + F.log2(F.col("n_both") / F.greatest(n_term, "n_both"))) / information

    # A word stands on at least as many lines as hold it with an entity. Common words are out by that alone, and only
    # the rest must be counted on all lines.
    near_entities = entity_lines.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n_least"))
    pairs = stored(pairs.join(near_entities, "term").where(disclosure("n_least") >= threshold), "possible-pairs")
    candidates = stored(pairs.select("term").distinct(), "candidates")
    counts = (
        all_lines.select("line", F.explode(_terms(F.col("text"))).alias("term"))
        .join(broadcast_up_to(candidates, BROADCAST_ROWS), "term")
        .groupBy("term", "line")
        .agg(F.lit(1).alias("one"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    return (
        pairs.join(counts, "term")
        .groupBy("term")
        .agg(F.max(disclosure("n_term")).alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def find_personal_data(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.9, support: int = 3
) -> DataFrame:
    """``key``, ``text`` and an array of spans for each kind of personal data.

    Spans have ``start``, ``end`` (in characters, end exclusive) and ``value``.
    The kinds are ``email``, ``ip``, ``card``, ``phone`` and ``term``, the last
    for words whose disclosure reaches ``threshold``. Null texts are read as
    empty. Each row of ``docs`` gives one row; rows that share a key share
    their revealing words. Other columns are not read.
    """
    own = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    terms = stored(revealing_terms(own, threshold, support), "terms")
    held = stored(
        own.select("doc_id", F.explode(_terms(F.col("text"))).alias("term"))
        .join(broadcast_up_to(terms, BROADCAST_ROWS), "term")
        .groupBy(F.col("doc_id").alias("holder"))
        .agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("words")),
        "holders",
    )
    marked = own.join(broadcast_up_to(held, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("holder")), "left")
    edge = r"[\p{L}\p{N}]"
    words = F.concat(F.lit(rf"(?<!{edge})(?:(?i)"), "words", F.lit(rf")(?!{edge})"))
    found = _find(_entities(marked.select("doc_id", "text", words.alias("_words"))), {"term": F.col("_words")})
    return found.select(F.col("doc_id").alias(key), F.col("text").alias(text), *KINDS)


def sanitise(found: DataFrame, text: str = "text") -> DataFrame:
    """The rows of :func:`find_personal_data` with each span generalised to its kind in brackets.

    Where spans overlap, the first one is named and all of them are removed.
    """
    spans = F.array_sort(
        F.transform(
            F.flatten(F.array(*map(of_kind, KINDS))),
            lambda s: F.struct(s["start"], s["end"], F.concat(F.lit("["), s["kind"], F.lit("]")).alias("kind")),
        )
    )
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def add(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, span["kind"])))
        return F.struct(parts.otherwise(state["parts"]).alias("parts"), F.greatest(state["at"], span["end"]).alias("at"))

    def rest(state: Column) -> Column:
        tail = F.substring(F.col(text), state["at"] + 1, F.length(F.col(text)))
        return F.concat(F.array_join(state["parts"], ""), tail)

    return found.withColumn(text, F.aggregate(spans, start, add, rest))
