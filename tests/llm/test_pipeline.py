"""Stages of the corpus pipeline on small tables built here."""

from __future__ import annotations

import tempfile

import corpus_pipeline as corpus

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def test_stages_keep_columns_and_clean_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    words = "river stone cloud garden window paper silver morning".split()
    body = lambda i: " ".join(words[(i * 7 + k * (i + 1)) % 8] + str(i) for k in range(30))
    rows = [(i, body(i) + " nastyword" * (i % 4 == 0), "en", "s", 1, "kept") for i in range(200)]
    rows += [(500, body(1), "en", "s", 1, "kept"), (501, body(2), None, None, None, None), (501, body(2), None, None, None, None), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    for name, stage in corpus.STAGES[:4]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns, name
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    left = sorted(r["doc_id"] for r in docs.collect())
    assert left == sorted(set(range(200)) - set(range(0, 200, 4)) - {1, 2} | {500, 501})
    assert corpus.pack(spark, docs, folder).select("doc_id").distinct().count() == len(left)
    for _, stage in corpus.STAGES:
        stage(spark, docs.limit(0), folder).collect()


def test_unlike_texts_under_one_id_stay(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(60))
    rows = [(1, text("river")), (1, text("stone")), (1, text("stone")), (2, text("stone") + "\n"), (2, text("cloud"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == sorted({rows[0], rows[1], rows[4]})


def test_copies_without_an_id_go(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(60))
    rows = [(1, text("river")), (None, text("river")), (None, text("stone")), (None, text("stone")), (None, text("cloud")), (None, text("cloud") + "\n"),
            (2, text("paper")), (None, text("paper") + "\n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    exact = corpus.drop_exact_copies(spark, docs, "")
    assert sorted(map(str, map(tuple, exact.collect()))) == sorted(map(str, set(rows) - {rows[1]}))
    left = [(r["doc_id"], r["text"].strip()) for r in corpus.drop_near_copies(spark, exact, "").collect()]
    assert sorted(map(str, left)) == sorted(map(str, [rows[0], rows[2], rows[4], rows[6]]))
