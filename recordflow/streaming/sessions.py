"""Chat sessions maintained over a stream of arriving turns.

Turns can arrive late and out of order, and a late turn may join sessions that were apart.
Joining works on parts of sessions just as on single turns: parts whose pause is within the gap
become one.  So each micro-batch only stores the parts that its own turns form, and reading the
sessions joins the parts of all batches.  The stream keeps no state, turns of any delay count,
and a replayed batch replaces its own parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.streaming.common import BATCH_COL, read_batches, run_available, write_batch

GAP_MINUTES = 60
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
PART_SCHEMA = "conv_id bigint, start_us bigint, end_us bigint, turns array<bigint>"


def turn_parts(turns: DataFrame) -> DataFrame:
    """Each turn as a part of a session; ``turns`` holds twice its number, plus one if the user sent it."""
    time = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, ts)")
    code = F.col("turn").cast("bigint") * 2 + (F.col("sender") == "user").cast("bigint")
    return turns.select(F.col("conv_id").cast("bigint"), time.alias("start_us"), time.alias("end_us"), F.array(code).alias("turns"))


def merge_parts(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join parts of a conversation that are at most ``gap_minutes`` apart; ``session_no`` counts them by time.

    Parts that begin within one stretch of that length always belong together.  They are joined
    first, wherever they are, so even a very long conversation brings few rows to one task.
    """
    gap = gap_minutes * 60_000_000
    joined = lambda rows, *keys: rows.groupBy("conv_id", *keys).agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.array_distinct(F.flatten(F.collect_set("turns"))).alias("turns"))
    near = joined(parts, F.floor(F.col("start_us") / gap).alias("stretch"))
    order = Window.partitionBy("conv_id").orderBy("start_us")
    before = F.max("end_us").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start_us") - before > gap, F.lit(True)).cast("int")
    numbered = near.withColumn("begins", begins).withColumn("session_no", F.sum("begins").over(order).cast("int"))
    return joined(numbered, "session_no")


def store_batch(turns: DataFrame, out_dir: str, batch_id: int, gap_minutes: int = GAP_MINUTES) -> None:
    parts = merge_parts(turn_parts(turns), gap_minutes)
    write_batch(parts.select("conv_id", "start_us", "end_us", "turns"), f"{out_dir}/sessions", batch_id)


def run_sessions(turns: DataFrame, out_dir: str, checkpoint: str, gap_minutes: int = GAP_MINUTES):
    store = lambda batch, batch_id: store_batch(batch, out_dir, batch_id, gap_minutes)
    return run_available(turns.writeStream.foreachBatch(store), checkpoint)


def _from_micros(name: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, {name}, {EPOCH})")


def current_sessions(spark: SparkSession, out_dir: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """All sessions of the turns that have arrived so far; ``gap_minutes`` is that of the stream."""
    parts = read_batches(spark, f"{out_dir}/sessions", PART_SCHEMA).drop(BATCH_COL)
    return merge_parts(parts, gap_minutes).select(
        "conv_id", "session_no", _from_micros("start_us").alias("session_start"), _from_micros("end_us").alias("session_end"),
        F.size("turns").cast("bigint").alias("n_turns"), F.size(F.filter("turns", lambda t: t % 2 == 1)).cast("bigint").alias("n_user_turns"))
