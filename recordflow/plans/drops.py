"""Jobs over raw ticket drops: load, header report, manifest, quarantine, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import DROP_HEADER, TICKET_COLUMNS
from recordflow.operators.tickets import latest_per_id
from recordflow.runtime import job_dir, publish_version, read_table, run_dir
from recordflow.sources.drops import LOADED_COLUMNS, DropLoad
from recordflow.sources.tickettable import LOAD, TicketTable


def drop_load(spark: SparkSession, data_dir: str) -> DropLoad:
    return DropLoad(read_table(spark, data_dir, "drop_lines"))


def ticket_table(spark: SparkSession, data_dir: str) -> TicketTable:
    """The ticket table that lasts between runs over the same input folder."""
    return TicketTable(spark, job_dir(spark, data_dir, "ticket_table"))


def _appended(spark: SparkSession, data_dir: str, part: str, file_col: str) -> DataFrame:
    """Append the delivered drops to the lasting table; return what it holds of their files."""
    lines = read_table(spark, data_dir, "drop_lines")
    table = ticket_table(spark, data_dir)
    table.append(lines)
    files = lines.select(F.col("file_name").alias(file_col)).distinct()
    return table.read(part).join(files, file_col, "left_semi").drop(LOAD)


def ingest_ticket_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every reconcilable ticket drop into the lasting ticket table.

    Rejected files with their reason, quarantined lines and the manifest go beside it.
    Running the job again adds nothing; sources are never touched.
    """
    return _appended(spark, data_dir, "tickets", "source_file").select(*LOADED_COLUMNS)


def drop_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = drop_load(spark, data_dir).manifest().columns
    return _appended(spark, data_dir, "manifest", "file_name").select(*columns)


def accumulate_ticket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the ticket table month by month of delivery, each run adding to what the last one left.

    The table starts as the loaded tickets.  Every month's run is repeated at the end, which
    adds nothing.  Returns per month the files loaded and rejected, their rows in the final
    table, and the size of the table right after the month's first run.
    """
    table = TicketTable(spark, run_dir(spark, data_dir, "accumulate_ticket_table"))
    table.start_from(read_table(spark, data_dir, "violations"))
    lines = read_table(spark, data_dir, "drop_lines").withColumn("month", F.trunc("arrived_at", "month"))
    months = [r[0] for r in lines.select("month").distinct().orderBy("month").collect()]
    deliveries = [lines.where(F.col("month") == m).drop("month") for m in months]
    runs = [(m, table.append(d), table.read().count()) for m, d in zip(months, deliveries)]
    for delivery in deliveries:
        table.append(delivery)
    sizes = spark.createDataFrame(runs, f"month date, {LOAD} string, n_table_rows bigint")
    files = table.read("manifest").groupBy(LOAD).agg(F.count_if(F.col("status") == "loaded").alias("n_loaded"),
                                                     F.count_if(F.col("status") == "rejected").alias("n_rejected"))
    rows = table.read().groupBy(LOAD).agg(F.count(F.lit(1)).alias("n_rows"))
    return (sizes.join(files, LOAD, "left").join(rows, LOAD, "left")
                 .select("month", "n_loaded", "n_rejected", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_table_rows"))


def match_drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_load(spark, data_dir).headers.select(
        "file_name", "position", "raw_name", "expected_name", "distance")


def malformed_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = drop_load(spark, data_dir).malformed().columns
    return _appended(spark, data_dir, "malformed", "source_file").select(*columns)


def merge_current(state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Upsert by ticket id: the newest load wins; order- and rerun-independent."""
    return latest_per_id(state.select(*TICKET_COLUMNS).unionByName(new_rows.select(*TICKET_COLUMNS)))


def upsert_loaded_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    state = read_table(spark, data_dir, "violations")
    new_rows = drop_load(spark, data_dir).rows().drop("line_no")
    staging = run_dir(spark, data_dir, "upsert_loaded_drops")
    merge_current(state, new_rows).write.parquet(staging)
    return spark.read.parquet(publish_version(spark, staging, f"{ticket_table(spark, data_dir).root}/current"))


def drop_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each ticket drop's header drifted from the expected one, by arrival.

    Per ticket file: header width; fields naming their expected column exactly and
    fields mapped at a positive distance; expected names with no header and with two or
    more; whether the mapped names come out of expected order; status.
    """
    load = drop_load(spark, data_dir)
    per = load.headers.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_fields"),
        F.count_if(F.col("distance") == 0).alias("n_exact"),
        F.count_if(F.col("distance") > 0).alias("n_inexact"),
        F.count_distinct("expected_idx").alias("n_names"),
        F.sort_array(F.collect_list(F.struct("position", "expected_idx"))).alias("order"))
    doubled = (load.headers.groupBy("file_name", "expected_idx").agg(F.count(F.lit(1)).alias("c"))
                   .groupBy("file_name").agg(F.count_if(F.col("c") >= 2).alias("n_doubled")))
    idxs = F.transform("order", lambda x: x["expected_idx"])
    arrived = load.lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return (per.join(doubled, "file_name").join(load.status.select("file_name", "status"), "file_name")
               .join(arrived, "file_name")
               .select("file_name", "arrived_at", F.col("n_fields").cast("int"), F.col("n_exact").cast("int"),
                       F.col("n_inexact").cast("int"),
                       (F.lit(len(DROP_HEADER)) - F.col("n_names")).cast("int").alias("n_missing"),
                       F.col("n_doubled").cast("int"), (idxs != F.array_sort(idxs)).alias("reordered"), "status"))
