"""Source divergence against its reference SQL, on small made-up texts with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from tickstream.llm.source_divergence import SOURCE_DIVERGENCE_SQL, _batch_counts, source_divergence

SCHEMA = "text string, lang string, source string, term string, n long"


def check(spark, rows, expected_sql=SOURCE_DIVERGENCE_SQL):
    docs = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA)
    found = Counter(tuple(r) for r in source_divergence(docs).collect())
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert found == Counter(con.execute(expected_sql).fetchall())
    return found


def test_equals_sql_with_odd_rows(spark):
    draw = random.Random(4)
    words = [f"wörd{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)]
    rows = []
    for i in range(240):
        source = draw.choice("aabcé")
        common = words[: 150 if source == "a" else 90]
        text = " ".join(draw.choices(common, weights=range(len(common), 0, -1), k=draw.randint(0, 60)))
        rows.append((text.upper() if i % 9 == 0 else text, draw.choice(["en", "en", "de"]), source))
    rows += [(None, "en", "silent"), ("", "en", None), ("x1y\tx\x00y!", None, None), ("few words", "fr", "a"), (None, "fr", "b")]
    rows += [("copy copy", "en", "a")] * 12
    found = check(spark, rows)
    assert found[("fr", "a", "pair", "b", 0, 1)] == 1
    assert any(part == "term" and item == "copy" for _, _, part, item, _, _ in found)


def test_a_batch_gives_one_row_for_each_term_of_a_source():
    texts = pa.array(["skipped", "Word word", "", "word é-É", "1 word"])[1:]
    batch = pa.RecordBatch.from_arrays([texts, pa.array(["en"] * 4), pa.array(["a", "a", "a", "b"])], ["text", "lang", "source"])
    (found,) = _batch_counts(iter([batch]))
    expected = [("a", "word", 3, 2), ("a", "É", 1, 1), ("a", "é", 1, 1), ("b", "word", 1, 1)]
    assert sorted((r["source"], r["term"], r["n"], r["docs"]) for r in found.to_pylist()) == expected


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_sql_on_documents(spark, data_dir, name):
    docs = spark.read.parquet(f"{data_dir}/{name}/documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/{name}/documents.parquet'")
    assert Counter(tuple(r) for r in source_divergence(docs).collect()) == Counter(con.execute(SOURCE_DIVERGENCE_SQL).fetchall())
