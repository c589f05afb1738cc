"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import hardnegatives
from recordflow.llm.hardnegatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string"  # the last name clashes with an inner column


def brute(rows, step):
    x = {i: (label, [int(np.floor(256 * c)) for c in v]) for i, v, label, _ in rows}
    out = []
    for a in (i for i in x if i % step == 0):
        scores = sorted((-sum(p * q for p, q in zip(x[a][1], x[i][1])), i) for i in x if i != a)
        for p, i in [s for s in scores if x[s[1]][0] == x[a][0]][:5]:
            near = [(n, j) for n, j in scores if x[j][0] != x[a][0] and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(near[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 90])
def test_equals_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hardnegatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hardnegatives, "BLOCK_ANCHORS", block // 3)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 40)) * (0.1 + rng.random(40)) + rng.normal(size=(5, 40))[rng.integers(0, 5, 700)] * 0.4
    x[100:250] = x[100]  # many copies under all labels
    x[300] *= 1000
    x[301] = 0
    rows = [(i * 3, v.tolist(), int(rng.integers(0, 4)), "") for i, v in enumerate(x)]
    rows += [(5, x[0].tolist(), 77, ""), (10, x[1, :7].tolist(), 1, ""), (20, x[2].tolist() + [3.0], 2, ""), (40, [], 2, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows, 10)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1, ""), (0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.8, 0.0], 2, ""), (2, [0.8, 0.0], 2, ""), (3, [0.8, nan], 2, ""), (4, [0.8, inf], 2, ""),
            (5, [0.8, None], 2, ""), (6, None, 2, ""), (7, [0.8, 0.0], None, ""), (None, [0.8, 0.0], 2, ""), (8, [1e300, 0.0], 2, ""), (9, [0.7, 5.0], 3, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 65536, 256 * 204), (0, 1, 2, 9, 65536, 256 * 179)]
    assert hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(frame, F.lit(False)).count() == 0
