"""How far the sources of a corpus differ in the words they use, per language.

Every source of a language gives each word a probability by how often it uses
the word, smoothed and held as a whole number of billionths. Two sources
diverge by ``f = (p - q)^2 / (p + q)``, summed over all words of the language;
all steps are exact.

A word's probability depends on its count alone, so words with equal counts
are handled at once. For every source and count, a bit set marks the words
used that often. The bits that two sets share count the words in one cell of
the two sources' joint table, and ``f`` is computed once for each cell. Words
that a source lacks are the complement of its other sets. Bit sets hold 64
words, and words of similar frequency share a set, so that few counts occur in
each. Sets of different words are independent, which spreads the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.text import broadcast_up_to, limit_batches, stored

# By byte of UTF-8: everything in ASCII that is not a letter separates terms.
IS_LETTER = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
SCALE = 1_000_000_000
# Sources up to which their table is broadcast.
BROADCAST_SOURCES = 100_000

# What source_divergence returns for the table ``documents``, in DuckDB's dialect.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
used AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM used GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
counts AS (SELECT lang, source, term, count(*) AS n FROM used JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
totals AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL),
probabilities AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
         1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (coalesce(t.total, 0) + 2 * v) AS p
  FROM sources s JOIN kept k USING (lang) JOIN sizes USING (lang)
  LEFT JOIN totals t ON t.lang = s.lang AND t.source = s.source
  LEFT JOIN counts c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
whole AS (
  SELECT c.lang, c.term, 1 + (1000000000::HUGEINT * (sum(c.n) + 2)) // (any_value(t.total) + 2 * any_value(v)) AS q
  FROM counts c JOIN sizes USING (lang) JOIN (SELECT lang, sum(total) AS total FROM totals GROUP BY lang) t USING (lang)
  GROUP BY c.lang, c.term),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         coalesce((SELECT sum(((x.p - y.p) * (x.p - y.p)) // (x.p + y.p))
                   FROM probabilities x JOIN probabilities y ON x.lang = y.lang AND x.term = y.term
                   WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q)) // (p + q)
  FROM probabilities JOIN whole USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)))::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts, and the row that each stands in.

    A term is a run of letters with A-Z in lower case; every character beyond
    ASCII counts as a letter.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letter = IS_LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    rows = offsets[:-1][np.diff(offsets) > 0]
    first[rows] = letter[rows]  # a term doesn't go on from one text to the next
    starts = np.flatnonzero(first)
    ends = np.append(np.cumsum(letter)[starts] - 1, letter.sum()).astype(np.int32)
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(FOLDED[data[letter]]))
    return found, np.searchsorted(offsets, starts, side="right") - 1


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each language and source of a batch."""
    for batch in batches:
        terms, doc = _terms(batch.column("text").cast(pa.string()))
        if not len(terms):
            continue
        terms = terms.dictionary_encode()
        different = len(terms.dictionary)
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        in_doc, n = np.unique(doc * different + terms.indices.to_numpy(), return_counts=True)
        in_group, place, docs = np.unique(
            group[in_doc // different] * different + in_doc % different, return_inverse=True, return_counts=True
        )
        group = in_group // different
        columns = [
            lang.dictionary.take(pa.array(group // len(source.dictionary))),
            source.dictionary.take(pa.array(group % len(source.dictionary))),
            terms.dictionary.take(pa.array(in_group % different)),
            pa.array(np.bincount(place, n).astype(np.int64)),
            pa.array(docs),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences in ``docs`` documents for each ``lang``, ``source`` and ``term``.

    Terms are counted within each batch of texts first, so that the shuffle's
    aggregation sees a row for each different term and not for each use.
    """
    limit_batches(docs.sparkSession)
    return (
        docs.select("lang", "source", F.coalesce("text", F.lit("")).alias("text"))
        .mapInArrow(_batch_counts, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )


def numbered_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """The terms in at least ``least_docs`` documents of their language, with their bit.

    ``block`` and ``bit`` give each term a place of its own in a bit set;
    terms of similar frequency share a block. ``in_lang`` counts the term's
    occurrences in its language.
    """
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
        .where(F.col("docs") >= least_docs)
        .drop("docs")
    )
    order = [F.col("lang"), F.col("in_lang").desc(), F.col("term")]
    numbered = kept.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    return numbered.select(
        "lang", "term", "in_lang", F.shiftright("id", 6).alias("block"), (F.col("id") % 64).cast("int").alias("bit")
    )


def _probability(n: str, total: str) -> Column:
    """Smoothed share of a word in billionths, from its count, all counts and the number of ``words``."""
    return F.expr(f"1 + cast({SCALE} as decimal(12, 0)) * ({n} + 2) div ({total} + 2 * words)")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _block_sums(rows: pa.Table) -> pa.Table:
    """Divergence of every two sources over the words of one block.

    ``rows`` holds a bit set and its probability for every source and count;
    where the count is 0, the set still holds all words of the block.
    """
    names = rows["source"].combine_chunks().dictionary_encode()
    source = names.indices.to_numpy()
    p = rows["p"].to_numpy()
    bits = rows["bits"].to_numpy().view(np.uint64).copy()
    unused = rows["n"].to_numpy() == 0
    used = np.zeros(len(names.dictionary), np.uint64)
    np.bitwise_or.at(used, source[~unused], bits[~unused])
    bits[unused] &= ~used[source[unused]]
    sums = np.zeros((len(used), len(used)), np.int64)
    for a in range(len(used)):
        own = source == a
        words = np.bitwise_count(bits[own, None] & bits).astype(np.int64)
        apart = p[own, None] - p
        np.add.at(sums[a], source, (words * (apart * apart // (p[own, None] + p))).sum(axis=0))
    a, b = np.nonzero(~np.eye(len(used), dtype=bool))
    return pa.table(
        {
            "lang": pa.array([rows["lang"][0].as_py()] * len(a), pa.string()),
            "source": names.dictionary.take(pa.array(a)),
            "item": names.dictionary.take(pa.array(b)),
            "value": sums[a, b],
        }
    )


def source_divergence(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    least_docs: int = 10,
    top_terms: int = 10,
) -> DataFrame:
    """Divergence of each source from the others of its language, and its most typical terms.

    One row for each ``lang``, ``source``, ``part`` and ``item``. In part
    ``pair``, ``item`` is another source and ``value`` their divergence. In
    part ``term``, ``item`` is one of the ``top_terms`` terms that raise the
    source's divergence from its whole language most, of those it uses more
    than the language does. ``rank`` counts from 1 by falling value, then by
    item. Terms in fewer than ``least_docs`` documents of the language don't
    count. Null texts, languages and sources count as empty. A source without
    terms still has a row for each other source; where a language keeps no
    term, all values are 0. An empty table gives no rows, and other columns
    are ignored.
    """
    plain = docs.select(
        F.coalesce(F.col(lang), F.lit("")).alias("lang"),
        F.coalesce(F.col(source), F.lit("")).alias("source"),
        F.col(text).alias("text"),
    )
    counts = stored(term_counts(plain), "term-counts")
    kept = stored(numbered_terms(counts, least_docs), "terms")
    uses = stored(counts.drop("docs").join(kept, ["lang", "term"]), "term-uses")

    sizes = kept.groupBy("lang").agg(F.count("*").alias("words"), F.sum("in_lang").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(
        plain.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .fillna(0, ["total", "words", "lang_total"]),
        "sources",
    )
    sources = broadcast_up_to(sources, BROADCAST_SOURCES)

    bit = F.expr("shiftleft(1L, bit)")
    levels = uses.groupBy("lang", "block", "source", "n").agg(F.bit_or(bit).alias("bits")).join(sources, ["lang", "source"])
    blocks = kept.groupBy("lang", "block").agg(F.bit_or(bit).alias("bits"))
    unused = blocks.join(sources, "lang").withColumn("n", F.lit(0).cast("long"))
    columns = ["lang", "block", "source", "n", "bits", _probability("n", "total").cast("long").alias("p")]
    sums = (
        levels.select(columns)
        .unionByName(unused.select(columns))
        .groupBy("lang", "block")
        .applyInArrow(_block_sums, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    pairs = (
        sources.select("lang", "source")
        .join(sources.select("lang", F.col("source").alias("item")), "lang")
        .where("source <> item")
        .join(sums, ["lang", "source", "item"], "left")
        .fillna(0, ["value"])
    )
    typical = (
        uses.join(sources, ["lang", "source"])
        .withColumns({"p": _probability("n", "total"), "q": _probability("in_lang", "lang_total")})
        .where("p > q")
        .select("lang", "source", F.col("term").alias("item"), _divergence("p", "q").cast("long").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def part(name: str, rows: DataFrame) -> DataFrame:
        ranked = rows.withColumn("rank", rank)
        return ranked.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")

    return part("pair", pairs).unionByName(part("term", typical).where(F.col("rank") <= top_terms))
