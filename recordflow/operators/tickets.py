"""Cleaning, splitting and deduplication of the ticket table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.config import PLATE_PLACEHOLDERS, SPLIT_80_THRESHOLD, SPLIT_SEED, TEXT_COLUMNS, TICKET_COLUMNS
from recordflow.functions.dates import parse_ticket_date
from recordflow.functions.text import normalize_text

CLEAN_COLUMNS = (["id_infraccion", "fecha_infraccion", "anio_infraccion"] + TEXT_COLUMNS
                 + ["dia", "mes_numero"])


def clean_tickets(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed date with day and month number, normalised text, coordinates and lineage dropped.

    ``keep`` lists extra input columns to carry through unchanged (e.g. a split tag).
    """
    fecha = parse_ticket_date("fecha_infraccion")
    cols = [F.col("id_infraccion"), fecha.alias("fecha_infraccion"), F.col("anio_infraccion")]
    cols += [normalize_text(c).alias(c) for c in TEXT_COLUMNS]
    cols += [F.dayofmonth(fecha).alias("dia"), F.month(fecha).alias("mes_numero")]
    cols += [F.col(c) for c in (keep or [])]
    return df.select(*cols)


def known_plate(plate: Column) -> Column:
    """Whether an upper-cased, trimmed plate names a vehicle; NULL counts as unknown."""
    return F.coalesce((plate != "") & ~plate.isin(*PLATE_PLACEHOLDERS), F.lit(False))


def split_hash(key: Column, seed: int = SPLIT_SEED) -> Column:
    """First 8 lower-case hex digits of md5('<seed>:<key>'), NULL key read as empty text."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.substring(F.md5(text), 1, 8)


def assign_split(df: DataFrame, key: str = "id_infraccion", threshold: str = SPLIT_80_THRESHOLD,
                 seed: int = SPLIT_SEED, out: str = "split") -> DataFrame:
    """Tag each row ``train`` or ``test`` by a keyed hash, independent of order and partitioning."""
    part = F.when(split_hash(F.col(key), seed) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(out, part)


def latest_per_id(df: DataFrame, columns: list[str] | None = None, counts: bool = False,
                  keys: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``id_infraccion``: the latest ``loaded_at`` wins, then the
    greatest ``source_file``, then the smallest whole row (columns in table order, NULL
    first).  Exact copies count once.  With ``counts``, adds ``n_versions`` (distinct
    whole rows of the id) and ``n_copies`` (rows of the id).  ``keys`` asks for one row of
    each combination of other columns instead.

    Spark drops all but the first row of an id before the shuffle, so an id with very many
    rows does not gather them in one task.
    """
    columns = columns or TICKET_COLUMNS
    known = df.where(F.col("id_infraccion").isNotNull()).select(*columns)
    newest = Window.partitionBy(*(keys or ["id_infraccion"])).orderBy(
        F.desc_nulls_last("loaded_at"), F.desc_nulls_last("source_file"), *[F.asc_nulls_first(c) for c in columns])
    best = known.withColumn("_n", F.row_number().over(newest)).where("_n = 1").drop("_n")
    if not counts:
        return best
    per_id = (known.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
                   .groupBy("id_infraccion").agg(F.count(F.lit(1)).alias("n_versions"), F.sum("_copies").alias("n_copies")))
    return best.join(per_id, "id_infraccion")
