"""Streams fed in waves, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from recordflow.plans import drops, tickets
from recordflow.runtime import read_table
from recordflow.streaming import drops as drop_stream
from recordflow.streaming import monthly, sessions as session_stream


def _rows(df):
    cols = sorted(df.columns)
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def _waves(df, col, n=3):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    width = (hi - lo) / n if hi > lo else 1
    tagged = df.withColumn("_w", F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)), F.lit(n - 1)))
    return [tagged.where(F.col("_w") == w).drop("_w", col) for w in range(n)]


def test_drop_stream_equals_batch_across_restarts(spark, medium):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_table(spark, medium, "drop_lines").withColumn("_o", F.unix_micros(F.col("arrived_at").cast("timestamp")))
    for wave in _waves(lines, "_o"):
        wave.repartition(3, "file_name").write.mode("append").parquet(f"{base}/landing")
        drop_stream.run_drop_ingest(drop_stream.drop_stream(spark, f"{base}/landing", 1), f"{base}/out", f"{base}/ckpt")
    before = _rows(drop_stream.loaded_tickets(spark, f"{base}/out"))
    drop_stream.run_drop_ingest(drop_stream.drop_stream(spark, f"{base}/landing", 1), f"{base}/out", f"{base}/ckpt")
    after = _rows(drop_stream.loaded_tickets(spark, f"{base}/out"))
    assert before == after
    assert after == _rows(drops.ingest_ticket_drops(spark, medium))
    rejected = drop_stream.rejected_files(spark, f"{base}/out").collect()
    assert len(rejected) == len({r["file_name"] for r in rejected})


def test_month_stream_equals_batch(spark, odd):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = read_table(spark, odd, "violations")
    keyed = rows.withColumn("_o", F.unix_micros(F.col("loaded_at").cast("timestamp")))
    for wave in _waves(keyed, "_o"):
        wave.write.mode("append").parquet(f"{base}/landing")
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 3).parquet(f"{base}/landing")
        monthly.run_monthly_counts(stream, f"{base}/out", f"{base}/ckpt", buckets=8)
    assert _rows(monthly.monthly_counts(spark, f"{base}/out")) == _rows(tickets.monthly_category_counts(spark, odd))


def test_month_stream_replayed_batch_changes_nothing(spark, small):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = read_table(spark, small, "violations")
    monthly.merge_batch(rows, f"{base}/out", 4)
    first = _rows(monthly.monthly_counts(spark, f"{base}/out"))
    monthly.merge_batch(rows, f"{base}/out", 4)
    assert _rows(monthly.monthly_counts(spark, f"{base}/out")) == first == _rows(
        tickets.monthly_category_counts(spark, small))


def test_replayed_batch_after_a_crash_adds_no_rows(spark, small):
    import os
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = read_table(spark, small, "drop_lines")
    lines.repartition(4, "file_name").write.parquet(f"{base}/landing")
    drop_stream.run_drop_ingest(drop_stream.drop_stream(spark, f"{base}/landing", 2), f"{base}/out", f"{base}/ckpt")
    before = _rows(drop_stream.loaded_tickets(spark, f"{base}/out"))
    commits = f"{base}/ckpt/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    # Simulate a crash after the sink wrote the batch but before the batch was committed.
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    drop_stream.run_drop_ingest(drop_stream.drop_stream(spark, f"{base}/landing", 2), f"{base}/out", f"{base}/ckpt")
    assert os.path.exists(os.path.join(commits, last))
    assert _rows(drop_stream.loaded_tickets(spark, f"{base}/out")) == before


def test_session_stream_runs_no_python_workers(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, ts timestamp_ntz, sender string, text string")
    plan = session_stream.merge_parts(session_stream.turn_parts(turns), 1)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
