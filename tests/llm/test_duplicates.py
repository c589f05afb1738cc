"""Exact and near duplicates against brute force, odd rows included."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from recordflow.llm.exact import exact_duplicates
from recordflow.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from recordflow.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, keep_id string"  # the last name clashes with a result column


def test_exact_groups_spread_over_ranges(spark):
    texts = ["same"] * 900 + ["a", "b", "b", "", None, " same", "x" * 100_000, "x" * 100_000]
    rows = [(i * 7 % 911, t, "other") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()}
    assert len(found) == len(rows)
    for text in {t or "" for t in texts}:
        ids = [i for i, t, _ in rows if (t or "") == text]
        assert {(found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) for i in ids if i != max(ids)} <= {(max(ids), len(ids), False)}
        assert found[max(ids)]["kept"] and found[max(ids)]["group_size"] == len(ids)


def test_exact_repeats_nulls_and_empty(spark):
    rows = spark.createDataFrame([(1, "a", ""), (1, "a", ""), (None, "a", ""), (None, "c", None)], SCHEMA)
    found = exact_duplicates(rows).collect()
    assert sorted((r["group_size"], r["kept"]) for r in found) == [(1, True), (3, False), (3, False), (3, True)]
    assert exact_duplicates(rows.limit(0)).count() == 0


def test_fingerprint_counts_every_shingle():
    text = "The cat\tsat on the CAT sat on the cat É"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(" \n") == 0 and fingerprint("Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_links_of_a_crowded_group_connect_like_all_pairs(spark):
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 1 << 63, dtype=np.uint64)
    prints = {int(centre)} | {int(p) for p in rng.integers(0, 1 << 63, 200, np.uint64)}
    while len(prints) < 700:
        near = int(centre)
        for bit in rng.choice(64, 5, replace=False):
            near ^= 1 << int(bit)
        prints.add(near)
    values = np.array(sorted(prints), np.uint64)
    root = {int(v): int(v) for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= 3]:
            root[find(int(v))] = find(int(w))
    rows = spark.createDataFrame([(int(v.view(np.int64)),) for v in values], "print bigint")
    found = {int(np.int64(r["node"]).view(np.uint64)): r["root"] for r in connected_components(fingerprint_links(rows, chunk=50)).collect()}
    groups = lambda of: {frozenset(v for v in map(int, values) if of(v) == r) for r in {of(v) for v in map(int, values)}}
    assert groups(find) == groups(lambda v: found.get(v, v))


def test_near_duplicates_of_odd_rows(spark):
    rows = spark.createDataFrame([(5, None, ""), (3, "", ""), (9, " \t", ""), (4, "word " * 30_000, ""), (None, "alone here now", "")], SCHEMA)
    found = {r["doc_id"]: r for r in near_duplicates(rows).collect()}
    assert {found[i]["component_id"] for i in (3, 5, 9)} == {3} and found[3]["fingerprint"] == "0" * 16
    assert found[4]["component_id"] == 4 and found[None]["component_id"] is None
    assert near_duplicates(rows.limit(0)).count() == 0
