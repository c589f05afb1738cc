"""Model jobs: quality laws, persistence and the closed form of naive Bayes."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F
from recordflow.operators import learning as stages
from recordflow.plans import learning


def test_forest_beats_the_majority_class(spark, medium):
    rows = {r["split"]: r for r in learning.train_category_end_to_end(spark, medium).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"]["accuracy"] > rows["test"]["majority_share"]


def test_training_and_scoring_share_rows_that_are_cleaned_once(spark, small, monkeypatch):
    cleaned, calls = learning.cleaned_split, []
    monkeypatch.setattr(learning, "cleaned_split", lambda *args: calls.append(args) or cleaned(*args))
    preds = learning.train_category_forest(spark, small)
    assert len(calls) == 1
    assert preds.where(F.col("split") == "test").count() == cleaned(spark, small).where("split = 'test' and dia is not null").count()


def test_no_task_of_a_classifier_gets_more_rows_as_the_table_grows(spark, monkeypatch):
    monkeypatch.setattr(stages, "TASK_ROWS", 100)
    row = dict(dia=1, categoria="A", **dict.fromkeys(stages.MODEL_INPUTS, "X"))
    train = spark.range(3000).select(*[F.lit(v).alias(c) for c, v in row.items()])
    rows = stages.fit_category_features(train)[1]
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 120


def test_reloaded_model_scores_the_same(spark, small):
    rows = learning.save_and_reload_model(spark, small).collect()
    assert rows and all(r["same"] for r in rows)


def test_naive_bayes_matches_closed_form(spark, small):
    feats = learning.feature_rows(spark, small).collect()
    train = [r for r in feats if r["split"] == "train"]
    labels = sorted({r["label"] for r in train})
    n = defaultdict(int)
    s = defaultdict(lambda: [0.0] * 9)
    for r in train:
        n[r["label"]] += 1
        s[r["label"]] = [a + b for a, b in zip(s[r["label"]], r["features"])]
    k, total = len(labels), len(train)
    prior = {c: math.log(n[c] + 1) - math.log(total + k) for c in labels}
    weight = {c: [math.log(x + 1) - math.log(sum(s[c]) + 9) for x in s[c]] for c in labels}
    want = {}
    for r in feats:
        if r["split"] != "test":
            continue
        scores = [(prior[c] + sum(x * w for x, w in zip(r["features"], weight[c])), -c) for c in labels]
        want.setdefault(r["id_infraccion"], set()).add(-max(scores)[1])
    got = learning.train_naive_bayes(spark, small).collect()
    assert len(got) == sum(1 for r in feats if r["split"] == "test")
    for r in got:
        assert r["prediction"] in want[r["id_infraccion"]]


def test_logistic_probabilities(spark, small):
    rows = learning.train_logistic_category(spark, small).collect()
    n_labels = len(learning.label_index(learning.frequency_encode(spark, small))
                   .where(F.col("label").isNotNull()).collect())
    for r in rows:
        assert len(r["probability"]) == n_labels
        assert abs(sum(r["probability"]) - 1.0) < 1e-9
        assert r["prediction"] == float(max(range(n_labels), key=lambda i: (r["probability"][i], -i)))


def test_forest_and_logistic_beat_majority_in_the_notebook_experiment(spark, medium):
    rows = {r["model"]: r for r in learning.compare_classifiers(spark, medium).collect()}
    assert set(rows) == {"logistic_regression", "random_forest", "naive_bayes"}
    assert all(r["n_test"] > 0 and r["n_train"] > 0 for r in rows.values())
    test = learning.notebook_features(spark, medium).where(F.col("split") == "test").collect()
    majority = sum(r["label"] == 0.0 for r in test) / len(test)
    assert rows["random_forest"]["accuracy"] > majority
    assert rows["logistic_regression"]["accuracy"] > majority
