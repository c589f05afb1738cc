"""Nearest neighbours and revisit records against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from recordflow.llm import neighbours
from recordflow.llm.neighbours import nearest_neighbours
from recordflow.llm.revisits import resolve_revisits


def test_recall_and_ties(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 8)).astype(np.float32)
    x[100:400] = x[100]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = x.astype(float) @ x[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores.round(9)))[:10]
        hits += len(set(best) & set(part["vec_id"]))
        assert np.allclose(part.sort_values("rank")["score"], scores[part.sort_values("rank")["vec_id"]])
    assert found["query_id"].nunique() == 150 and hits / 1500 >= 0.9


def test_small_blocks_find_the_same(spark, monkeypatch):
    x = np.random.default_rng(1).normal(size=(1500, 6))
    x[200:700] = x[200]  # a crowded leaf
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    found = lambda: sorted(map(tuple, nearest_neighbours(rows, rows.where("vec_id % 5 = 0"), 10).collect()))
    whole = found()
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 90)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    assert found() == whole and len(whole) == 3000


def test_odd_vectors_and_few_candidates(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [0.5, 0.5])],
                                 "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 1, 0.5), (2, 6, 0.5)]
    assert nearest_neighbours(rows.limit(0), rows).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda d: dt.datetime(2024, 1, d)
    tag = lambda v: [("ETag", v), ("Content-Length", "5")]
    rows = [(1, "response", "http://www.a.org/x", at(1), "d1", tag("one")), (2, "revisit", "https://a.org/x/", at(2), None, tag("one")),
            (3, "response", "http://a.org/x", at(3), "d2", tag("two")), (4, "revisit", "http://a.org/x#f", at(4), None, tag("one")),
            (5, "revisit", "http://a.org/x?utm_source=q", at(5), "d2", None), (6, "revisit", "http://b.org", at(5), None, None),
            (7, "revisit", None, at(5), None, None), (8, None, "http://a.org/x", at(6), None, None)]
    schema = "record_id bigint, record_type string, url string, captured_at timestamp, payload_digest string, headers array<struct<name:string,value:string>>"
    frame = spark.createDataFrame(rows, schema)
    found = {r["record_id"]: (r["status"], r["refers_to"]) for r in resolve_revisits(frame).collect()}
    assert found == {2: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 3), 6: ("missing", None), 7: ("missing", None)}
    assert resolve_revisits(frame.limit(0)).count() == 0
    busy = spark.createDataFrame([(i, "response" if i % 50 == 0 else "revisit", "http://a.org", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), None, None)
                                  for i in range(2000)], schema)
    assert resolve_revisits(busy).where("refers_to <> record_id - record_id % 50 or status <> 'resolved'").count() == 0


def test_revisits_of_random_captures_equal_a_plain_search(spark):
    rng = random.Random(9)
    schema = "record_id bigint, record_type string, url string, captured_at timestamp, payload_digest string, headers array<struct<name:string,value:string>>"
    pages = ["http://a.org/x", "http://a.org/x?ref=main", "http://a.org/x?ref=dev", "http://a.org/x?id=1&utm_source=q", "http://b.org/"]
    plain = dict(zip(pages, ["x", "x main", "x dev", "x 1", "b"])) | {"https://www.a.org/x?id=1#top": "x 1", "//B.org": "b"}
    rows = [(i, rng.choice(["response", "revisit"]), rng.choice(list(plain)), dt.datetime(2024, 1, 1, rng.randrange(20)), rng.choice(["d1", "d2", None]), None) for i in range(600)]
    expected = {}
    for i, kind, url, at, digest, _ in rows:
        if kind == "revisit":
            stored = max(((t, j, d) for j, k, u, t, d, _ in rows if k == "response" and plain[u] == plain[url] and (t, j) < (at, i)), default=None, key=lambda r: r[:2])
            changed = stored and digest and stored[2] and digest != stored[2]
            expected[i] = ("missing", None) if not stored else ("changed", None) if changed else ("resolved", stored[1])
    found = {r["record_id"]: (r["status"], r["refers_to"]) for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert found == expected
