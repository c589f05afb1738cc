"""Laws the jobs must keep whatever the data: splits, shares, repartitioning."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from recordflow.config import TICKET_COLUMNS
from recordflow.operators.tickets import assign_split, latest_per_id
from recordflow.plans import tickets
from recordflow.runtime import read_table


def test_split_is_disjoint_complete_and_keyed(spark, odd):
    rows = tickets.split_train_test(spark, odd).collect()
    base = read_table(spark, odd, "violations").collect()
    assert Counter(tuple(r[c] for c in TICKET_COLUMNS) for r in rows) == \
           Counter(tuple(r[c] for c in TICKET_COLUMNS) for r in base)
    parts = defaultdict(set)
    for r in rows:
        parts[r["id_infraccion"]].add(r["split"])
    assert all(len(p) == 1 for p in parts.values())
    share = sum(r["split"] == "train" for r in rows) / len(rows)
    assert 0.75 < share < 0.85


def test_shares_sum_to_one(spark, odd):
    for row in tickets.value_shares(spark, odd).groupBy("column_name").agg(F.sum("share").alias("s")).collect():
        assert abs(row["s"] - 1.0) < 1e-9
    assert abs(sum(r["share"] for r in tickets.category_shares(spark, odd).collect()) - 1.0) < 1e-9


def test_keyed_results_do_not_depend_on_partitioning(spark, odd):
    df = read_table(spark, odd, "violations")
    cols = TICKET_COLUMNS + ["n_versions", "n_copies"]
    a = Counter(tuple(r[c] for c in cols) for r in latest_per_id(df, counts=True).collect())
    b = Counter(tuple(r[c] for c in cols) for r in latest_per_id(df.repartition(3, "placa"), counts=True).collect())
    c = Counter(tuple(r[c] for c in cols) for r in latest_per_id(df.coalesce(1), counts=True).collect())
    assert a == b == c
    s1 = {r["id_infraccion"]: r["split"] for r in assign_split(df).collect()}
    s2 = {r["id_infraccion"]: r["split"] for r in assign_split(df.repartition(5)).collect()}
    assert s1 == s2
