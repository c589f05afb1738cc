"""Near duplicates of the LSH forest against comparing all pairs of full sets."""

from __future__ import annotations

import random
import re

import pytest

from recordflow.llm import minhash
from recordflow.llm.minhash import near_duplicates

SCHEMA = "doc_id bigint, text string, component_id string"  # the last name clashes with a result column


def brute(rows):
    """Component of each id by comparing every pair of shingle sets."""
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def corpus():
    """Made-up texts: families of edited copies of all degrees, a passage many share, and odd rows."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    fresh = lambda n: rng.choices(vocabulary, k=n)
    texts = []
    for size, edits in ((120, 5), (30, 9), (12, 2)):
        base = fresh(110)
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randrange(edits)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    passage = fresh(40)
    texts += [" ".join(fresh(30) + passage + fresh(20)) for _ in range(60)]
    texts += ["One Two", "one\ttwo", "two one", "a b c d", "a b c d a b c d", "", None, " \n ", "Été un deux trois quatre", "été un deux trois quatre"]
    return [(i * 37 % 1009, t, "other") for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowded", [1000, 25])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(minhash, "CROWDED", crowded)
    rows = corpus()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert found == brute(rows)


def test_equal_signatures_beyond_a_region_are_compared_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CROWDED", 8)
    monkeypatch.setattr(minhash, "DEPTHS", (1, 2))
    rows = corpus()[:160]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute(rows)


def test_crowded_regions_are_split_once_for_each_depth(spark, monkeypatch, capsys):
    """The regions read what each split wrote; none of them repeats the splits before it."""
    monkeypatch.setattr(minhash, "CROWDED", 8)
    sets = minhash._sketches(spark.createDataFrame(corpus()[:160], SCHEMA), 4).dropDuplicates(["set_key"])
    regions = minhash._regions(sets)
    regions.explain()
    plan = capsys.readouterr().out
    assert plan.count("LeftAnti") > 2
    assert "LeftSemi" not in plan


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "the same five words here"
    rows = spark.createDataFrame([(7, text, ""), (7, text, ""), (7, "another text with other words", ""), (None, text, ""), (None, "alone " * 50_000, ""), (9, text + " and", "")], SCHEMA)
    found = sorted(near_duplicates(rows).collect(), key=str)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (0, 7, False), (7, 7, True), (7, 7, True), (7, 7, True), (9, 9, True)]
    assert near_duplicates(rows.limit(0)).count() == 0
