"""Tickets per month and category family, maintained over a stream of loads.

Each ticket id counts once, in its current version (latest ``loaded_at``, then greatest
``source_file``, then smallest row).  The state holds current versions in buckets of the id
hash; a micro-batch merges with the buckets it touches and recounts their months.

Nothing is overwritten.  A batch writes new versions of its buckets under its own number and
names them in an index last of all; readers take the newest indexed version of each bucket.
A crash in the middle of a batch therefore leaves the state before it, and a replayed batch
starts from that state again.  Older versions are no longer read and may be removed by age.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import TICKET_COLUMNS
from recordflow.operators.tickets import latest_per_id
from recordflow.plans.tickets import monthly_counts as count_months
from recordflow.runtime import path_exists
from recordflow.streaming.common import run_available

BUCKET = "_bucket"
VERSION = "_version"
COUNT_SCHEMA = f"month date, grupo string, n long, n_late long, {VERSION} long, {BUCKET} int"
#: What tells a ticket's current version and its month and family: of rows that were loaded together the
#: smallest counts, and columns after the category can't change which category that is.
STATE_COLUMNS = [*TICKET_COLUMNS[:TICKET_COLUMNS.index("categoria") + 1], "source_file", "loaded_at"]
#: Files that each bucket of the state is written to, side by side.
WRITERS = 4


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{path}/{VERSION}={version}")


def bucket_versions(spark: SparkSession, out_dir: str, before: int | None = None) -> dict[int, int]:
    """Newest complete version of each bucket, from batches before the given one."""
    if not path_exists(spark, f"{out_dir}/index"):
        return {}
    index = spark.read.schema(f"{BUCKET} int, {VERSION} long").parquet(f"{out_dir}/index")
    index = index if before is None else index.where(F.col(VERSION) < before)
    return {r[0]: r[1] for r in index.groupBy(BUCKET).agg(F.max(VERSION)).collect()}


def _only(versions: dict[int, int]) -> Column:
    """Condition on the partition columns that selects one version of each bucket."""
    by_version: dict[int, list[int]] = {}
    for bucket, version in versions.items():
        by_version.setdefault(version, []).append(bucket)
    return reduce(or_, [(F.col(VERSION) == v) & F.col(BUCKET).isin(b) for v, b in by_version.items()], F.lit(False))


def merge_batch(batch: DataFrame, out_dir: str, buckets: int, batch_id: int = 0) -> None:
    """Fold one batch of loaded rows into the bucketed state and recount touched buckets."""
    spark = batch.sparkSession
    rows = batch.where(F.col("id_infraccion").isNotNull()).select(*STATE_COLUMNS)
    touched = [r[0] for r in rows.select(bucket_of(F.col("id_infraccion"), buckets)).distinct().collect()]
    if not touched:
        return
    known = {b: v for b, v in bucket_versions(spark, out_dir, batch_id).items() if b in touched}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + f", {VERSION} long, {BUCKET} int"
    state = spark.read.schema(schema)
    if known:
        rows = state.parquet(f"{out_dir}/state").where(_only(known)).select(*STATE_COLUMNS).unionByName(rows)
    merged = latest_per_id(rows, STATE_COLUMNS).withColumn(BUCKET, bucket_of(F.col("id_infraccion"), buckets))
    _write_version(merged.repartition(F.col(BUCKET), F.pmod(F.hash("id_infraccion"), F.lit(WRITERS))), f"{out_dir}/state", batch_id)
    # Months are counted from the new state as written, of which they need only a few columns.
    written = state.parquet(f"{out_dir}/state/{VERSION}={batch_id}")
    _write_version(count_months(written, [BUCKET]), f"{out_dir}/counts", batch_id)
    # The index names touched buckets even where no countable ticket is left in them.
    (spark.createDataFrame([(b,) for b in touched], f"{BUCKET} int").coalesce(1)
          .write.mode("overwrite").parquet(f"{out_dir}/index/{VERSION}={batch_id}"))


def run_monthly_counts(tickets: DataFrame, out_dir: str, checkpoint: str, buckets: int = 64):
    """Fold every available load into the month counts; return when done."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_batch(batch, out_dir, buckets, batch_id)
        batch.unpersist()

    return run_available(tickets.writeStream.foreachBatch(sink), checkpoint)


def monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    versions = bucket_versions(spark, out_dir)
    counts = (spark.read.schema(COUNT_SCHEMA).parquet(f"{out_dir}/counts").where(_only(versions)) if versions
              else spark.createDataFrame([], COUNT_SCHEMA))
    return (counts.groupBy("month", "grupo").agg(F.sum("n").alias("n"), F.sum("n_late").alias("n_late"))
                  .select("month", "grupo", F.col("n").cast("bigint"), F.col("n_late").cast("bigint")))
