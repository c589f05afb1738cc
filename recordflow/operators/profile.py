"""Column profiles: NULL shares, value counts and shares, modes, top values.

Every profile over many columns is one pass: the columns are unpivoted into
``(column_name, value)`` pairs and counted by one aggregation, which Spark combines
map-side, so a hot value costs one row per task and column before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame):
    """The row count of ``df`` as a scalar-subquery column (no join, evaluated once)."""
    return df.select(F.count(F.lit(1))).scalar()


def null_shares(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, position, n_null, n_rows, null_share)``; share NULL on an empty table.

    Only NULL counts: empty strings and NaN are values.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                          F.col(f"n{i}").alias("n_null")) for i, c in enumerate(cols)]))
    return (one.select(pairs.alias("p"), "n_rows")
               .select("p.column_name", "p.position", F.col("p.n_null").cast("bigint").alias("n_null"),
                       F.col("n_rows").cast("bigint").alias("n_rows"))
               .withColumn("null_share", F.try_divide(F.col("n_null"), F.col("n_rows")).cast("double")))


def unpivot_values(df: DataFrame, cols: list[str], value_type: str = "string", keep: list[str] | None = None) -> DataFrame:
    """Long form ``(column_name, value)`` of the given columns, one row per input cell, beside the columns ``keep``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast(value_type).alias("value")) for c in cols]))
    return df.select(*(keep or []), pairs.alias("p")).select(*(keep or []), "p.column_name", "p.value")


def value_counts(df: DataFrame, cols: list[str], keep_null: bool = True) -> DataFrame:
    """``(column_name, value, n)`` for every distinct value of every column."""
    long = unpivot_values(df, cols)
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def value_shares(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, n, share)``; NULL is a value; shares of a column sum to 1."""
    total = row_count(df)
    return (value_counts(df, cols, keep_null=True)
            .withColumn("share", (F.col("n") / total).cast("double")))


def column_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, mode, n_mode, n_non_null)``; ties to the smallest value; all-NULL gives NULL, 0."""
    counts = value_counts(df, cols, keep_null=False)
    best = counts.groupBy("column_name").agg(
        F.min(F.struct(-F.col("n"), F.col("value"))).alias("b"),
        F.sum("n").alias("n_non_null"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (names.join(best, "column_name", "left")
                 .select("column_name", F.col("b.value").alias("mode"),
                         F.coalesce(-F.col("b.col1"), F.lit(0)).cast("bigint").alias("n_mode"),
                         F.coalesce(F.col("n_non_null"), F.lit(0)).cast("bigint").alias("n_non_null")))


def top_values(df: DataFrame, cols: list[str], k: int) -> DataFrame:
    """``(column_name, rank, value, n)``: the k most frequent non-NULL values per column.

    The ranking window runs over the per-value counts, not the rows.
    """
    counts = value_counts(df, cols, keep_null=False)
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select("column_name", F.col("rank").cast("int"), "value", "n"))
