"""Phrase counts and scores against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from recordflow.llm import collocations as module
from recordflow.llm.collocations import collocations
from recordflow.runtime import released_tables

SCHEMA = "doc_id bigint, text string, lang string, score string"  # the last name clashes with a result column


def brute(rows, occurrences, best):
    counts, words = {}, Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 6):
                counts.setdefault(lang or "und", Counter()).update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p for p in f if len(p) > 1 and f[p] >= occurrences}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p in chosen:
            if any(len(q) > len(p) and f[q] >= f[p] and inside(p, q) for q in chosen):
                continue
            score, _, k = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k, k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def corpus():
    """Made-up texts in three languages with set phrases, repeated words and odd rows."""
    rng = random.Random(7)
    phrases = ["once upon a time", "as soon as", "New York City council meeting", "la la la la la la", "ça va", "x y", "y x"]
    plain = [f"w{i}" for i in range(25)]
    rows = []
    for i in range(500):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice(plain) for _ in range(rng.randrange(60))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r", "!? "]) for p in parts)
        rows.append((i // 2, text, rng.choice(["en", "en", "fr", None]), "other"))
    return rows + [(1, None, "en", None), (2, "", "xx", None), (3, "...", None, None), (None, "upon a time", "fr", None), (4, "once upon " * 30_000, "long", None)]


@pytest.mark.parametrize("shards,best", [(1, 2000), (3, 2000), (5, 7)])
def test_phrases_equal_those_counted_one_by_one(spark, shards, best):
    rows = corpus()
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), 40, best, shards)
    assert sorted(map(tuple, found.collect())) == brute(rows, 40, best)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_phrases_are_added_up_at_the_end_of_their_circle(spark, monkeypatch):
    """``once`` isn't written again for each shard, and ``often`` keeps its few occurrences in the first ones."""
    texts = ["once often often often", "often often often", "often often often", "often " * 31]
    docs = spark.createDataFrame(spark.sparkContext.parallelize([("en", t) for t in texts], 4), "lang string, text string")
    tables, materialise = [], module.materialise
    monkeypatch.setattr(module, "materialise", lambda df: tables.append(materialise(df)) or tables[-1])
    with released_tables(spark):
        found = {r["phrase"]: r["n"] for r in module.phrase_counts(docs, 40, 4).collect()}
        assert found == {"often": 40, "": 41}
        assert [i for i, table in enumerate(tables) if table.where("phrase = 'once'").count()] == [0, 3]


def test_texts_are_split_into_words_once():
    """A scan counts the same phrases from the numbers of the words as from the text."""
    text = b"once upon a time. upon a time .. a"
    words, codes = module._numbered(text)
    assert words == [b".", b"once", b"upon", b"a", b"time"]
    assert codes.tolist() == [1, 2, 3, 4, 0, 2, 3, 4, 0, 0, 3]
    since = np.zeros(module.SLOTS, np.uint8)
    listed = lambda *args: [(p.to_pylist(), s.tolist(), n.tolist()) for p, s, n in module._count(*args)]
    assert listed(text, 5, 0, since, 3) == listed(b" ".join(words), 5, 0, since, 3, codes)
    counted = {p: k for phrases, _, n in listed(text, 5, 0, since, 3) for p, k in zip(phrases, n)}
    assert (counted["upon a time"], counted["once upon a"], counted[""]) == (2, 1, 8)


def test_phrases_that_share_a_slot_are_counted_over_a_full_circle():
    """``x y`` looks frequent from step 1 on, through a phrase in the same slot, but ``x`` only is from step 2 on."""
    x, y, z = (np.array([xxhash.xxh3_64_intdigest(w, 5)], np.uint64) for w in (b"x", b"y", b"z"))
    since = np.full(module.SLOTS, module.NEVER, np.uint8)
    for phrase, step in ((x, 2), (y, 1), (z, 1), (module._longer(x, y), 1), (module._longer(y, z), 1)):
        since[module._slots(phrase)] = step
    steps = {}
    for step in range(8):
        for phrases, start, _ in module._count(b"x y z", 5, step, since, 3):
            for phrase, first in zip(phrases.to_pylist(), start.tolist()):
                steps.setdefault((phrase, first), []).append(step)
    assert steps[("x y z", 2)] == [2, 3, 4]
    assert all(seen == [first, first + 1, first + 2] for (_, first), seen in steps.items())
