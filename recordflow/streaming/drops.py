"""The drop load as a restartable stream over arriving drop lines.

Each micro-batch holds whole files (a delivery's lines arrive together) and is loaded
with exactly the batch rules of ``recordflow.sources.drops``.  Loaded rows, rejected
files and quarantined lines are written per batch id, so a replayed batch overwrites
its own output and no file is loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.drops import LOADED_COLUMNS, DropLoad
from recordflow.streaming.common import BATCH_COL, read_batches, run_available, write_batch

DROP_LINE_SCHEMA = "file_name string, line_no bigint, line binary, arrived_at timestamp_ntz"


def drop_stream(spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DROP_LINE_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_dir)


def run_drop_ingest(lines: DataFrame, out_dir: str, checkpoint: str):
    """Load everything the stream has now; return when done.  Safe to call again."""

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        load = DropLoad(batch)
        write_batch(load.rows(), f"{out_dir}/tickets", batch_id)
        write_batch(load.rejected(), f"{out_dir}/rejected", batch_id)
        write_batch(load.malformed(), f"{out_dir}/malformed", batch_id)
        batch.unpersist()

    return run_available(lines.writeStream.foreachBatch(load), checkpoint)


def loaded_tickets(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = DropLoad(spark.createDataFrame([], DROP_LINE_SCHEMA)).rows().schema
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
    return read_batches(spark, f"{out_dir}/tickets", columns).drop(BATCH_COL).select(*LOADED_COLUMNS)


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rejected", "file_name string, reason string, arrived_at timestamp_ntz") \
        .drop(BATCH_COL).select("file_name", "reason", "arrived_at")
