"""Laws that tie related jobs to each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from recordflow.plans import places, requests


def test_only_resolved_requests_get_a_category(spark, small):
    rows = requests.predict_request_category(spark, small)
    assert rows.count() == rows.select("request_id").distinct().count()
    assert rows.where(F.col("status").startswith("found") != F.col("predicted_categoria").isNotNull()).isEmpty()


def test_catalog_names_are_distinct(spark, small):
    names = places.neighbourhood_catalog(spark, small)
    assert names.count() == names.distinct().count() > 0
