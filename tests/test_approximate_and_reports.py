"""Error bounds of the approximate profiles; the accuracy report against its predictions."""

from __future__ import annotations

from collections import Counter, defaultdict

from recordflow.config import TEXT_COLUMNS
from recordflow.plans import learning, tickets


def test_cardinality_estimates_within_five_percent(spark, odd):
    rows = tickets.clean_tickets(spark, odd).collect()
    exact = {c: len({r[c] for r in rows if r[c] is not None}) for c in TEXT_COLUMNS}
    got = {r["column_name"]: r for r in tickets.approx_column_cardinality(spark, odd).collect()}
    assert set(got) == set(TEXT_COLUMNS)
    for c, n in exact.items():
        assert abs(got[c]["approx_distinct"] - n) <= 0.05 * n, c
        assert got[c]["n_rows"] == len(rows)


def test_heavy_streets_bounds(spark, medium):
    rows = tickets.clean_tickets(spark, medium).collect()
    counts = Counter(r[c] for r in rows for c in ("calle1", "calle2", "calle3") if r[c] is not None)
    total = sum(counts.values())
    got = {r["street"]: r for r in tickets.approx_heavy_streets(spark, medium).collect()}
    assert {s for s, n in counts.items() if n >= 0.01 * total} <= set(got)
    for s, r in got.items():
        assert counts[s] >= 0.009 * total
        assert abs(r["approx_n"] - counts[s]) <= 0.001 * total
        assert r["n_total"] == total


def test_accuracy_report_follows_predictions(spark, small):
    model = learning.category_model(spark, small)
    names = dict(enumerate(model.stages[2].labels))
    preds = learning.forest_predictions(spark, small, model).collect()
    want = defaultdict(lambda: [0, 0])
    for r in preds:
        cat = names.get(int(r["label"])) if r["label"] is not None else None
        hit = r["label"] is not None and r["prediction"] == r["label"]
        for key in ((r["split"], cat), (r["split"], "*")):
            want[key][0] += 1
            want[key][1] += hit
    got = {(r["split"], r["categoria"]): [r["n_rows"], r["n_correct"]]
           for r in learning.accuracy_report(spark, small).collect()}
    assert got == dict(want)
