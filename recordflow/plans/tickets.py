"""Jobs over the loaded ticket table: deduplication, split, cleaning, imputation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.config import (IMPUTE_MAX_NULL_SHARE, MODEL_INPUTS, NOTEBOOK_MAX_NULL_SHARE, SPLIT_SEED, TEXT_COLUMNS, TICKET_COLUMNS)
from recordflow.functions.dates import parse_ticket_date, ticket_date_format
from recordflow.functions.rules import (borough_rule_no, canonical_borough, category_group,
                                        category_rule_no)
from recordflow.functions.text import ascii_fold, normalize_noisy_text, normalize_text
from recordflow.operators import profile
from recordflow.operators.stages import ModeImputer, ModeImputerModel
from recordflow.operators.tickets import assign_split, clean_tickets as clean, known_plate, latest_per_id
from recordflow.runtime import materialise, read_table, run_dir, write_parquet


def violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violations")


# ---------------------------------------------------------------- deduplication

def current_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per ticket id, with its number of versions and copies; written out."""
    out = latest_per_id(violations(spark, data_dir), counts=True)
    return write_parquet(out, run_dir(spark, data_dir, "current_tickets"))


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows without the version counts (not written)."""
    return latest_per_id(violations(spark, data_dir))


# ---------------------------------------------------------------- split and cleaning

def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row tagged ``train``/``test`` by md5 of its id; both parts written as folders."""
    tagged = assign_split(violations(spark, data_dir))
    path = run_dir(spark, data_dir, "split_train_test")
    tagged.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*TICKET_COLUMNS, "split")


def clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(violations(spark, data_dir))


def cleaned_split(spark: SparkSession, data_dir: str, threshold: str | None = None) -> DataFrame:
    """Cleaned rows tagged with their split part."""
    tagged = assign_split(violations(spark, data_dir), **({"threshold": threshold} if threshold else {}))
    return clean(tagged, keep=["split"])


def fit_mode_imputer(train: DataFrame, max_share: float = IMPUTE_MAX_NULL_SHARE, min_share: float = -1.0,
                     columns: list[str] | None = None) -> ModeImputerModel:
    return ModeImputer(inputCols=columns or TEXT_COLUMNS, maxNullShare=max_share, minNullShare=min_share).fit(train)


def impute_ticket_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning stage: modes learned on train fill NULLs of both parts; parts and modes written."""
    rows = cleaned_split(spark, data_dir)
    model = fit_mode_imputer(rows.where(F.col("split") == "train"))
    path = run_dir(spark, data_dir, "impute_ticket_modes")
    model.write().overwrite().save(f"{path}/modes")
    model.transform(rows).write.mode("overwrite").partitionBy("split").parquet(f"{path}/parts")
    return spark.read.parquet(f"{path}/parts").select(*clean_columns(), "split")


def clean_columns() -> list[str]:
    from recordflow.operators.tickets import CLEAN_COLUMNS
    return CLEAN_COLUMNS


def imputed(spark: SparkSession, data_dir: str, texts: list[str], others: list[str] | None = None) -> DataFrame:
    """The text columns ``texts`` of both parts with NULLs filled by train modes, ``others`` and ``split``.

    Only these columns are read, cleaned and written before the modes are learned from them.
    """
    rows = materialise(cleaned_split(spark, data_dir).select(*(others or []), "split", *texts))
    return fit_mode_imputer(rows.where(F.col("split") == "train"), columns=texts).transform(rows)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the label after cleaning and imputation."""
    rows = imputed(spark, data_dir, ["categoria"])
    total = profile.row_count(rows)
    return (rows.groupBy("categoria").agg(F.count(F.lit(1)).alias("n"))
                .select("categoria", "n", (F.col("n") / total).cast("double").alias("share")))


# ---------------------------------------------------------------- profiles

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = violations(spark, data_dir)
    return profile.null_shares(df, df.columns)


def null_profile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of each ticket column per delivered drop file."""
    df = violations(spark, data_dir)
    cols = [c for c in df.columns if c not in ("source_file", "loaded_at")]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(c).isNull()).alias(f"n{i}")
                                                  for i, c in enumerate(cols)]
    per = df.groupBy("source_file").agg(*aggs)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n_null"))
                                for i, c in enumerate(cols)]))
    return (per.select("source_file", "n_rows", pairs.alias("p"))
               .select("source_file", "p.column_name", F.col("n_rows").cast("bigint"),
                       F.col("p.n_null").cast("bigint").alias("n_null"),
                       (F.col("p.n_null") / F.col("n_rows")).cast("double").alias("null_share")))


def imputable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = profile.null_shares(violations(spark, data_dir), TEXT_COLUMNS)
    s = F.col("null_share")
    return shares.select("column_name", "null_share",
                         (s <= IMPUTE_MAX_NULL_SHARE).alias("imputable"),
                         ((s > 0) & (s <= NOTEBOOK_MAX_NULL_SHARE)).alias("imputable_notebook"))


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_modes(clean_tickets(spark, data_dir), TEXT_COLUMNS)


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_shares(clean_tickets(spark, data_dir), MODEL_INPUTS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_values(clean_tickets(spark, data_dir), MODEL_INPUTS + ["categoria"], 10)


def key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct ids, NULL ids, distinct whole rows and repeated ids."""
    df = violations(spark, data_dir)
    per_id = df.groupBy("id_infraccion").agg(F.count(F.lit(1)).alias("n"))
    ids = per_id.agg(
        F.count_if(F.col("id_infraccion").isNotNull()).alias("n_ids"),
        F.coalesce(F.sum(F.when(F.col("id_infraccion").isNull(), F.col("n"))), F.lit(0)).alias("n_null_ids"),
        F.count_if(F.col("id_infraccion").isNotNull() & (F.col("n") > 1)).alias("n_repeated_ids"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"))
    distinct_rows = df.groupBy(*df.columns).agg(F.lit(1).alias("_")).select(F.count(F.lit(1))).scalar()
    return ids.select(F.col("n_rows").cast("bigint"), F.col("n_ids").cast("bigint"),
                      F.col("n_null_ids").cast("bigint"),
                      distinct_rows.cast("bigint").alias("n_distinct_rows"),
                      F.col("n_repeated_ids").cast("bigint"))


def raw_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct written neighbourhood and borough values with counts and first arrival."""
    df = violations(spark, data_dir)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in ("colonia", "alcaldia")]))
    long = df.select(pairs.alias("p"), "loaded_at").select("p.column_name", "p.value", "loaded_at")
    return (long.where(F.col("value").isNotNull())
                .groupBy("column_name", "value")
                .agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first_loaded_at"))
                .withColumn("normalised", normalize_text("value")))


def text_normal_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three normal forms of each distinct raw place, category, colour and make spelling."""
    df = violations(spark, data_dir)
    cols = ["colonia", "alcaldia", "categoria", "color", "marca_general"]
    long = profile.unpivot_values(df, cols).where(F.col("value").isNotNull()).distinct()
    return long.select("column_name", F.col("value").alias("raw"),
                       normalize_text("value").alias("f1"), normalize_noisy_text("value").alias("f2"),
                       ascii_fold("value").alias("f3"))


def parse_ticket_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = violations(spark, data_dir).groupBy(F.col("fecha_infraccion").alias("raw")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("raw", parse_ticket_date("raw").alias("parsed"),
                         ticket_date_format("raw").alias("format"), "n")


def sample_impute(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded uniform draw of a fill value per text column among its distinct train values."""
    rows = cleaned_split(spark, data_dir)
    long = profile.unpivot_values(rows.where(F.col("split") == "train"), TEXT_COLUMNS) \
        .where(F.col("value").isNotNull()).distinct()
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("column_name"), F.lit(":"), F.col("value")))
    draws = long.groupBy("column_name").agg(
        F.min_by("value", digest).alias("fill_value"), F.count(F.lit(1)).alias("n_candidates"))
    nulls = profile.null_shares(rows, TEXT_COLUMNS).select("column_name", "n_null")
    return (nulls.join(draws, "column_name", "left")
                 .select("column_name", "fill_value",
                         F.coalesce(F.col("n_candidates"), F.lit(0)).cast("bigint").alias("n_candidates"),
                         F.when(F.col("fill_value").isNotNull(), F.col("n_null")).otherwise(F.lit(0))
                          .cast("bigint").alias("n_filled")))


# ---------------------------------------------------------------- rules and grouped views

def canonical_borough_map(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = (violations(spark, data_dir)
              .groupBy(normalize_noisy_text("alcaldia").alias("normalised"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (counts.select("normalised", borough_rule_no(F.col("normalised")).alias("rule_no"),
                          canonical_borough(F.col("normalised")).alias("borough"), "n")
                  .where(F.col("rule_no").isNotNull()))


def category_group_map(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = (violations(spark, data_dir)
              .groupBy(normalize_noisy_text("categoria").alias("normalised"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select("normalised", category_rule_no(F.col("normalised")).alias("rule_no"),
                         category_group(F.col("normalised")).alias("grupo"), "n")


def borough_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = violations(spark, data_dir)
    counts = (df.select(canonical_borough(normalize_noisy_text("alcaldia")).alias("borough"),
                        category_group(normalize_noisy_text("categoria")).alias("grupo"))
                .where(F.col("borough").isNotNull())
                .groupBy("borough", "grupo").agg(F.count(F.lit(1)).alias("n")))
    per_borough = counts.groupBy("borough").agg(F.sum("n").alias("nb"))
    return (counts.join(per_borough, "borough")
                  .select("borough", "grupo", "n", (F.col("n") / F.col("nb")).cast("double")
                          .alias("share_in_borough")))


def monthly_counts(current: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Tickets and late tickets per month of ticket date and category family (and ``keys``)."""
    keys = keys or []
    day = parse_ticket_date("fecha_infraccion")
    rows = current.select(*keys, F.trunc(day, "month").alias("month"),
                          category_group(normalize_noisy_text("categoria")).alias("grupo"),
                          (F.col("loaded_at") > F.date_add(day, 45).cast("timestamp_ntz")).alias("late"))
    return (rows.where(F.col("month").isNotNull()).groupBy(*keys, "month", "grupo")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("late").alias("n_late")))


def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(current_rows(spark, data_dir))


def area_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket count and three most frequent categories per (borough, neighbourhood)."""
    rows = imputed(spark, data_dir, ["alcaldia", "colonia", "categoria"]).where(F.col("alcaldia").isNotNull() & F.col("colonia").isNotNull())
    counts = rows.groupBy("alcaldia", "colonia", "categoria").agg(F.count(F.lit(1)).alias("n"))
    area = counts.groupBy("alcaldia", "colonia").agg(F.sum("n").alias("area_rows"))
    w = Window.partitionBy("alcaldia", "colonia").orderBy(F.col("n").desc(), F.col("categoria").asc())
    ranked = (counts.where(F.col("categoria").isNotNull()).withColumn("rank", F.row_number().over(w))
                    .where(F.col("rank") <= 3))
    return (ranked.join(area, ["alcaldia", "colonia"])
                  .select("alcaldia", "colonia", F.col("rank").cast("int"), "categoria", "n",
                          (F.col("n") / F.col("area_rows")).cast("double").alias("share"),
                          F.col("area_rows").cast("bigint")))


def top_streets_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    df = violations(spark, data_dir)
    rows = df.select(canonical_borough(normalize_noisy_text("alcaldia")).alias("borough"),
                     normalize_text("calle1").alias("calle1"))
    counts = (rows.where(F.col("borough").isNotNull() & F.col("calle1").isNotNull())
                  .groupBy("borough", "calle1").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("borough").orderBy(F.col("n").desc(), F.col("calle1").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 20)
                  .select("borough", F.col("rank").cast("int"), "calle1", "n"))


def repeat_offender_plates(spark: SparkSession, data_dir: str, min_tickets: int = 3) -> DataFrame:
    """Plates with at least ``min_tickets`` current tickets, their date span and top family."""
    cur = current_rows(spark, data_dir)
    plate = F.upper(F.trim(F.col("placa")))
    rows = (cur.select(plate.alias("placa"), parse_ticket_date("fecha_infraccion").alias("d"),
                       category_group(normalize_noisy_text("categoria")).alias("grupo"))
               .where(known_plate(F.col("placa"))))
    per_group = rows.groupBy("placa", "grupo").agg(F.count(F.lit(1)).alias("g"),
                                                   F.min("d").alias("d0"), F.max("d").alias("d1"))
    return (per_group.groupBy("placa")
                     .agg(F.sum("g").alias("n_tickets"), F.min("d0").alias("first_date"),
                          F.max("d1").alias("last_date"),
                          F.min(F.struct(-F.col("g"), F.col("grupo"))).alias("_t"))
                     .where(F.col("n_tickets") >= min_tickets)
                     .select("placa", F.col("n_tickets").cast("bigint"), "first_date", "last_date",
                             F.col("_t.grupo").alias("top_grupo")))


# ---------------------------------------------------------------- approximate profiles

def approx_column_cardinality(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates of the 15 text columns (1% relative standard error).

    The columns are unpivoted and sketched per column name, so each task keeps one
    sketch per column instead of one wide buffer holding all fifteen.
    """
    rows = clean_tickets(spark, data_dir)
    long = profile.unpivot_values(rows, TEXT_COLUMNS)
    est = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
    names = spark.createDataFrame([(c,) for c in TEXT_COLUMNS], "column_name string")
    total = profile.row_count(rows)
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("bigint").alias("approx_distinct"),
        total.cast("bigint").alias("n_rows"))


def approx_heavy_streets(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Streets holding at least ``share`` of pooled street values.

    A frequent-items sketch (support ``share / 2``) proposes a bounded candidate set
    that contains every street above the support; only those candidates are then
    counted exactly, so no count of every street is ever built.
    """
    rows = clean_tickets(spark, data_dir)
    pooled = (profile.unpivot_values(rows, ["calle1", "calle2", "calle3"])
              .where(F.col("value").isNotNull()).select(F.col("value").alias("street")))
    total = profile.row_count(pooled)
    candidates = (pooled.stat.freqItems(["street"], share / 2)
                  .select(F.explode("street_freqItems").alias("street")))
    counted = (pooled.join(F.broadcast(candidates), "street")
                     .groupBy("street").agg(F.count(F.lit(1)).alias("approx_n")))
    return (counted.select("street", "approx_n", total.cast("bigint").alias("n_total"))
                   .where(F.col("approx_n") >= F.lit(share) * F.col("n_total")))
