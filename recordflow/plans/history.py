"""Jobs that follow tickets and plates through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.config import TICKET_COLUMNS
from recordflow.functions.dates import parse_ticket_date
from recordflow.functions.rules import group_of
from recordflow.operators.tickets import known_plate, latest_per_id
from recordflow.plans.tickets import current_rows, violations
from recordflow.runtime import materialise, run_dir, write_parquet

LINEAGE = ("source_file", "loaded_at")


def ticket_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every ticket with the period in which it was current; written as a table.

    Each load counts one row of an id.  Loads that repeat the values of the one before start
    no version; a return to earlier values does.
    """
    loads = latest_per_id(violations(spark, data_dir), keys=["id_infraccion", "loaded_at"])
    facts = [c for c in TICKET_COLUMNS if c not in LINEAGE]
    order = Window.partitionBy("id_infraccion").orderBy("loaded_at")
    values = F.struct(*facts)
    starts = loads.withColumn("_same", F.lag(values).over(order).eqNullSafe(values)).where("not _same")
    history = starts.select(
        "id_infraccion", F.row_number().over(order).alias("version_no"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(order).alias("valid_to"), *[c for c in facts if c != "id_infraccion"])
    return write_parquet(history, run_dir(spark, data_dir, "ticket_version_history"))


def plate_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plate's tickets in order of date and id, with the category family before each.

    Tickets are ordered within a plate's day, and days within a plate, so that a plate with
    very many tickets is spread over its days.
    """
    rows = current_rows(spark, data_dir).select(
        F.upper(F.trim("placa")).alias("placa"), parse_ticket_date("fecha_infraccion").alias("fecha"), "id_infraccion",
        group_of("categoria").alias("grupo"))
    rows = materialise(rows.where(known_plate(F.col("placa")) & F.col("fecha").isNotNull()))
    plate = Window.partitionBy("placa")
    before = plate.orderBy("fecha")
    days = (rows.groupBy("placa", "fecha").agg(F.count(F.lit(1)).alias("n"), F.max_by("grupo", "id_infraccion").alias("last"))
                .select("placa", "fecha", F.coalesce(F.sum("n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
                        F.lag("last").over(before).alias("day_before_grupo"), F.lag("fecha").over(before).alias("day_before"),
                        F.sum("n").over(plate).alias("n_tickets")))
    within = Window.partitionBy("placa", "fecha").orderBy("id_infraccion")
    first = F.row_number().over(within) == 1
    return rows.join(days, ["placa", "fecha"]).select(
        "placa", (F.col("earlier") + F.row_number().over(within)).cast("int").alias("position"), "id_infraccion", "fecha", "grupo",
        F.when(first, F.col("day_before_grupo")).otherwise(F.lag("grupo").over(within)).alias("previous_grupo"),
        F.when(first, F.date_diff("fecha", "day_before")).otherwise(F.lit(0)).alias("days_since_previous"), "n_tickets")
