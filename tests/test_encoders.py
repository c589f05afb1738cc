"""Learned stages on the small tables of the encoder examples."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from recordflow.operators import profile, stages
from recordflow.operators.learning import label_index
from recordflow.operators.stages import FrequencyEncoder, ModeImputer


def _shares(spark, unseen, train_vals, vals):
    train = spark.createDataFrame([(v,) for v in train_vals], "c string")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, c string")
    model = FrequencyEncoder(inputCols=["c"], unseen=unseen).fit(train)
    return {r["i"]: r["c_freq"] for r in model.transform(df).collect()}


def test_train_shares_and_unseen_options(spark):
    train, vals = ["a", "a", "b", None], ["a", "b", "b", "c", None]
    zero = _shares(spark, "zero", train, vals)
    assert zero == {0: 0.5, 1: 0.25, 2: 0.25, 3: 0.0, 4: 0.25}
    null = _shares(spark, "null", train, vals)
    assert null == {0: 0.5, 1: 0.25, 2: 0.25, 3: None, 4: 0.25}
    drop = _shares(spark, "drop", train, vals)
    assert drop == {0: 0.5, 1: 0.25, 2: 0.25, 4: 0.25}


def test_own_shares(spark):
    vals = ["a", "b", "b", "c", None]
    own = _shares(spark, "zero", vals, vals)
    assert own == {0: 0.2, 1: 0.4, 2: 0.4, 3: 0.2, 4: 0.2}


@pytest.mark.parametrize("unseen", ["zero", "null", "drop"])
def test_large_columns_get_the_same_shares(spark, monkeypatch, unseen):
    train = ["hot"] * 600 + [None] * 3 + ["", "null", "="] + [f"street {i}" for i in range(300)] * 2
    vals = ["hot"] * 50 + [None, "", "null", "=", "street 7", "new street", "hot"]
    small = _shares(spark, unseen, train, vals)
    monkeypatch.setattr(stages, "BROADCAST_VALUES", 10)
    monkeypatch.setattr(stages, "FREQUENT_SHARE", 0.01)
    assert _shares(spark, unseen, train, vals) == small


def test_a_frequent_value_of_a_large_column_spreads_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(stages, "BROADCAST_VALUES", 10)
    rows = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id").cast("string"))).alias("c"),
                                      F.col("id").cast("string").alias("d"))
    model = FrequencyEncoder(inputCols=["c", "d"]).fit(rows)
    assert model.getOrDefault("largeCols") == ["c", "d"]
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for k, v in zip(before, ("-1", "false")):
            spark.conf.set(k, v)
        sizes = [r["count"] for r in model.transform(rows).where("c = 'hot'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(sizes) < 2 * min(sizes) and sum(sizes) == 10_000


def test_modes_ties_and_label_order(spark):
    df = spark.createDataFrame([(v,) for v in "babac"], "c string")
    modes = profile.column_modes(df, ["c"]).collect()[0]
    assert (modes["mode"], modes["n_mode"], modes["n_non_null"]) == ("a", 2, 5)
    tagged = df.select(F.col("c").alias("categoria"), F.lit("train").alias("split"))
    labels = {r["categoria"]: r["label"] for r in label_index(tagged).collect()}
    assert labels == {"a": 0.0, "b": 1.0, "c": 2.0}


def test_imputer_threshold_is_inclusive(spark):
    rows = [(None if i < 7 else "x", None if i < 8 else "y") for i in range(10)]
    df = spark.createDataFrame(rows, "p string, q string")
    model = ModeImputer(inputCols=["p", "q"]).fit(df)
    assert model.modes == {"p": "x"}
    out = model.transform(df).collect()
    assert all(r["p"] == "x" for r in out)
    assert sum(r["q"] is None for r in out) == 8


def test_imputer_on_empty_training_table(spark):
    empty = spark.createDataFrame([], "p string")
    model = ModeImputer(inputCols=["p"]).fit(empty)
    assert model.modes == {}
    df = spark.createDataFrame([(None,)], "p string")
    assert model.transform(df).collect()[0]["p"] is None


def test_stages_survive_save_and_load(spark, tmp_path):
    train = spark.createDataFrame([("a", None), ("a", "z"), ("b", "z")], "c string, d string")
    imp = ModeImputer(inputCols=["c", "d"]).fit(train)
    enc = FrequencyEncoder(inputCols=["c", "d"]).fit(imp.transform(train))
    model = PipelineModel(stages=[imp, enc])
    path = str(tmp_path / "m")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    probe = spark.createDataFrame([("a", None), ("q", "z")], "c string, d string")
    cols = ["c", "d", "c_freq", "d_freq"]
    assert [tuple(r[c] for c in cols) for r in model.transform(probe).collect()] == \
           [tuple(r[c] for c in cols) for r in again.transform(probe).collect()]
