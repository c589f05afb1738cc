"""Jobs that answer lookup requests with a place, a date and a predicted category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import answers
from recordflow.plans.learning import category_model
from recordflow.plans.places import gazetteer
from recordflow.runtime import read_table, run_dir, write_parquet


def request_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return answers.request_calendar(read_table(spark, data_dir, "lookup_requests"))


def predict_request_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category predicted by the saved model for each resolved request; written out."""
    model = category_model(spark, data_dir)
    req = read_table(spark, data_dir, "lookup_requests")
    out = answers.predict_categories(req, gazetteer(spark, data_dir), model)
    return write_parquet(out.select("request_id", "status", "predicted_categoria"),
                         run_dir(spark, data_dir, "predict_request_category"))


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    model = category_model(spark, data_dir)
    req = read_table(spark, data_dir, "lookup_requests")
    return answers.answer_requests(req, gazetteer(spark, data_dir), model)


def request_answer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup requests per month of request time and resolution status, with the share of
    the month's requests: how often the service answers by point, by name or not at all."""
    from pyspark.sql import functions as F

    from recordflow.operators.places import resolve_location
    req = read_table(spark, data_dir, "lookup_requests")
    res = resolve_location(req, gazetteer(spark, data_dir)).select("request_id", "status")
    rows = req.select("request_id", F.trunc("requested_at", "month").alias("month")).join(res, "request_id")
    counts = rows.groupBy("month", "status").agg(F.count(F.lit(1)).alias("n"))
    per_month = counts.groupBy("month").agg(F.sum("n").alias("month_n"))
    return counts.join(per_month, "month").select(
        "month", "status", "n", (F.col("n") / F.col("month_n")).cast("double").alias("share"))
