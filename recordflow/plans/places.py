"""Jobs over place data: gazetteer, postal directory, catalogs and geocoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.dates import parse_ticket_date
from recordflow.functions.geo import haversine_km, valid_point
from recordflow.functions.rules import group_of
from recordflow.functions.text import fold_name
from recordflow.operators import places
from recordflow.operators.matching import nearest_entry
from recordflow.operators.tickets import clean_tickets
from recordflow.plans.tickets import current_rows
from recordflow.runtime import materialise, read_table, run_dir, write_parquet
from recordflow.sources.postal import parse_postal_lines


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer, materialised once for the jobs that join to it."""
    return materialise(places.build_gazetteer(read_table(spark, data_dir, "incident_points")))


def build_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer written as a table and exported as CSV with a header line."""
    out = run_dir(spark, data_dir, "build_gazetteer")
    g = write_parquet(places.build_gazetteer(read_table(spark, data_dir, "incident_points")), f"{out}/table")
    g.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/csv")
    return g


def parse_postal_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_postal_lines(read_table(spark, data_dir, "postal_lines"))


def nearest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest gazetteer neighbourhood for every distinct folded ticket neighbourhood."""
    tickets = read_table(spark, data_dir, "violations").select(fold_name("colonia").alias("value"))
    counts = tickets.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    counts = materialise(counts)
    g = gazetteer(spark, data_dir)
    catalog = g.groupBy(F.col("colonia").alias("name")).agg(F.min("ordinal").alias("rank"))
    m = nearest_entry(counts.select("value"), catalog)
    return m.join(counts, "value").select("value", "match", "distance", "n")


def match_postal(spark: SparkSession, data_dir: str, g: DataFrame | None = None) -> DataFrame:
    """Directory rows with folded names and their nearest gazetteer neighbourhood and borough."""
    g = g if g is not None else gazetteer(spark, data_dir)
    rows = materialise(parse_postal_directory(spark, data_dir).select(
        "line_no", "codigo_postal", fold_name("colonia").alias("colonia"), fold_name("alcaldia").alias("alcaldia")))
    col_cat = g.groupBy(F.col("colonia").alias("name")).agg(F.min("ordinal").alias("rank"))
    alc_cat = g.groupBy(F.col("alcaldia").alias("name")).agg(F.min("ordinal").alias("rank"))
    cm = nearest_entry(rows.select(F.col("colonia").alias("value")), col_cat).select(
        F.col("value").alias("colonia"), F.col("match").alias("colonia_normalizado"),
        F.col("distance").alias("colonia_distance"))
    am = nearest_entry(rows.select(F.col("alcaldia").alias("value")), alc_cat).select(
        F.col("value").alias("alcaldia"), F.col("match").alias("alcaldia_normalizado"),
        F.col("distance").alias("alcaldia_distance"))
    return (rows.join(cm, "colonia", "left").join(am, "alcaldia", "left")
                .select("line_no", "codigo_postal", "colonia", "alcaldia", "colonia_normalizado",
                        "alcaldia_normalizado", "colonia_distance", "alcaldia_distance"))


def match_postal_to_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_postal(spark, data_dir)


def _variant_pairs(matched: DataFrame) -> DataFrame:
    """``(kind, variant, canonical, distance)`` rows of the directory, both names non-NULL."""
    col = matched.select(F.lit("colonia").alias("kind"), F.col("colonia").alias("variant"),
                         F.col("colonia_normalizado").alias("canonical"), F.col("colonia_distance").alias("distance"))
    alc = matched.select(F.lit("alcaldia").alias("kind"), F.col("alcaldia").alias("variant"),
                         F.col("alcaldia_normalizado").alias("canonical"), F.col("alcaldia_distance").alias("distance"))
    return col.unionByName(alc).where(F.col("variant").isNotNull() & F.col("canonical").isNotNull())


def variant_table(matched: DataFrame) -> DataFrame:
    pairs = _variant_pairs(matched)
    per = pairs.groupBy("kind", "canonical").agg(F.count_distinct("variant").alias("n_variants"),
                                                 F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("kind").orderBy(F.col("n_variants").desc(), F.col("canonical").asc())
    return per.withColumn("rank", F.row_number().over(w).cast("int"))


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return variant_table(match_postal(spark, data_dir)).select("kind", "canonical", "n_variants", "n_rows", "rank")


def colliding_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    matched = materialise(match_postal(spark, data_dir))
    heavy = variant_table(matched).where(F.col("n_variants") > 1).select("kind", "canonical", "n_variants")
    pairs = _variant_pairs(matched).select("kind", "variant", "canonical", "distance").distinct()
    return pairs.join(heavy, ["kind", "canonical"]).select("kind", "variant", "canonical",
                                                           F.col("distance").cast("int"), "n_variants")


def borough_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical boroughs ordered by the directory spellings they absorbed; exported as CSV."""
    matched = match_postal(spark, data_dir)
    per = (matched.where(F.col("alcaldia_normalizado").isNotNull())
                  .groupBy("alcaldia_normalizado").agg(F.count_distinct("alcaldia").alias("n_spellings")))
    w = Window.orderBy(F.col("n_spellings").desc(), F.col("alcaldia_normalizado").asc())
    out = per.select(F.row_number().over(w).cast("int").alias("ordinal"), "alcaldia_normalizado",
                     F.col("n_spellings").cast("bigint"))
    path = run_dir(spark, data_dir, "borough_catalog")
    table = write_parquet(out, f"{path}/table")
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{path}/csv")
    return table


def neighbourhood_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gazetteer and matched directory neighbourhood names, deduplicated; exported as CSV."""
    g = gazetteer(spark, data_dir)
    matched = match_postal(spark, data_dir, g)
    names = (g.select(F.col("colonia").alias("name"), F.col("ordinal").alias("o"))
              .unionByName(matched.select(F.col("colonia_normalizado").alias("name"),
                                          F.lit(None).cast("bigint").alias("o")))
              .where(F.col("name").isNotNull())
              .groupBy("name").agg(F.min("o").alias("o")))
    in_dir = matched.where(F.col("colonia_normalizado").isNotNull()) \
                    .select(F.col("colonia_normalizado").alias("name")).distinct() \
                    .withColumn("in_directory", F.lit(True))
    w = Window.orderBy(F.col("o").asc_nulls_last(), F.col("name").asc())
    out = (names.join(in_dir, "name", "left")
                .select(F.row_number().over(w).cast("bigint").alias("ordinal"), F.col("name").alias("colonia"),
                        F.coalesce(F.col("in_directory"), F.lit(False)).alias("in_directory")))
    path = run_dir(spark, data_dir, "neighbourhood_catalog")
    table = write_parquet(out, f"{path}/table")
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{path}/csv")
    return table


def attach_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gazetteer(spark, data_dir)
    m = match_postal(spark, data_dir, g).select(
        F.col("colonia_normalizado").alias("colonia"), F.col("alcaldia_normalizado").alias("alcaldia"),
        "line_no", "codigo_postal")
    return g.join(m, ["colonia", "alcaldia"], "left").select(
        "colonia", "alcaldia", "latitud", "longitud", "line_no", "codigo_postal")


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tickets with the point of their named place; unknown places drop out."""
    rows = clean_tickets(read_table(spark, data_dir, "violations"))
    rows = rows.select("id_infraccion", "fecha_infraccion", fold_name("colonia").alias("colonia"),
                       fold_name("alcaldia").alias("alcaldia"))
    g = gazetteer(spark, data_dir).select("colonia", "alcaldia", "latitud", "longitud", "ordinal")
    return rows.join(g, ["colonia", "alcaldia"]).select(
        "id_infraccion", "fecha_infraccion", "colonia", "alcaldia", "latitud", "longitud", "ordinal")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    req = lookup_requests(spark, data_dir).select("request_id", "latitud", "longitud")
    return places.reverse_geocode(req, gazetteer(spark, data_dir))


def forward_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    req = lookup_requests(spark, data_dir).select("request_id", "alcaldia", "colonia")
    return places.forward_geocode(req, gazetteer(spark, data_dir))


def resolve_location(spark: SparkSession, data_dir: str) -> DataFrame:
    req = lookup_requests(spark, data_dir)
    return places.resolve_location(req, gazetteer(spark, data_dir))


def ticket_coordinate_check(spark: SparkSession, data_dir: str, radius_km: float = 2.0) -> DataFrame:
    """Per gazetteer place: ticket points that are fine, far, zero or impossible."""
    t = read_table(spark, data_dir, "violations").where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
    t = t.select(fold_name("colonia").alias("colonia"), fold_name("alcaldia").alias("alcaldia"),
                 F.col("latitud").alias("tlat"), F.col("longitud").alias("tlon"))
    g = gazetteer(spark, data_dir).select("colonia", "alcaldia", "latitud", "longitud")
    j = t.join(g, ["colonia", "alcaldia"])
    zero = (F.col("tlat") == 0.0) & (F.col("tlon") == 0.0)
    invalid = (F.abs(F.col("tlat")) > 90) | (F.abs(F.col("tlon")) > 180)
    far = haversine_km("tlat", "tlon", "latitud", "longitud") > radius_km
    cls = F.when(zero, "zero").when(invalid, "invalid").when(far, "far").otherwise("ok")
    j = j.withColumn("cls", cls)
    return j.groupBy("colonia", "alcaldia").agg(
        F.count_if(F.col("cls") == "ok").alias("n_ok"), F.count_if(F.col("cls") == "far").alias("n_far"),
        F.count_if(F.col("cls") == "zero").alias("n_zero"), F.count_if(F.col("cls") == "invalid").alias("n_invalid"))


def area_tickets_and_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and recorded incidents per neighbourhood and month: where enforcement and harm diverge."""
    place = ["alcaldia", "colonia", "month"]
    tickets = current_rows(spark, data_dir).select(
        fold_name("alcaldia").alias("alcaldia"), fold_name("colonia").alias("colonia"),
        F.trunc(parse_ticket_date("fecha_infraccion"), "month").alias("month"))
    harm = read_table(spark, data_dir, "incident_points").select(
        fold_name("alcaldia_catalogo").alias("alcaldia"), fold_name("colonia_catalogo").alias("colonia"),
        F.trunc("fecha_hecho", "month").alias("month"), "incident_id")
    none = F.lit(0).cast("bigint")
    sides = (tickets.dropna().groupBy(*place).agg(F.count(F.lit(1)).alias("n_tickets"))
                    .select(*place, "n_tickets", none.alias("n_incidents"), none.alias("n_victims"))
                    .union(harm.dropna(subset=place).groupBy(*place, "incident_id").agg(F.count(F.lit(1)).alias("n"))
                               .groupBy(*place).agg(none, F.count("incident_id"), F.sum("n"))))
    return sides.groupBy(*place).agg(*[F.sum(c).alias(c) for c in ("n_tickets", "n_incidents", "n_victims")])


def enrich_tickets(spark: SparkSession, data_dir: str, radius_km: float = 2.0) -> DataFrame:
    """One current row per ticket with date, category family, recognised place, postal codes and a
    trustworthy point; written as a table.

    Each distinct spelling of a place is looked up once.  A ticket's own point counts unless it
    is impossible or too far from the place.
    """
    g = gazetteer(spark, data_dir)
    rows = materialise(current_rows(spark, data_dir).select(
        "id_infraccion", parse_ticket_date("fecha_infraccion").alias("fecha"), group_of("categoria").alias("grupo"),
        fold_name("alcaldia").alias("fa"), fold_name("colonia").alias("fc"), "latitud", "longitud"))
    spellings = rows.select("fa", "fc").dropna().distinct()
    found = places.forward_geocode(spellings.select(
        F.struct("fa", "fc").alias("request_id"), F.col("fa").alias("alcaldia"), F.col("fc").alias("colonia")), g).where("found")
    codes = match_postal(spark, data_dir, g).groupBy(
        F.col("alcaldia_normalizado").alias("alcaldia"), F.col("colonia_normalizado").alias("colonia")).agg(
        F.array_sort(F.collect_set("codigo_postal")).alias("codigos_postales"))
    known = materialise(found.join(codes, ["alcaldia", "colonia"], "left").select(
        "request_id.fa", "request_id.fc", "alcaldia", "colonia", F.col("latitud").alias("plat"), F.col("longitud").alias("plon"),
        "codigos_postales"))
    lat, lon = F.col("latitud"), F.col("longitud")
    near = F.col("plat").isNull() | (haversine_km("latitud", "longitud", "plat", "plon") <= radius_km)
    own = F.coalesce(valid_point(lat, lon) & near, F.lit(False))
    out = rows.join(known, ["fa", "fc"], "left").select(
        "id_infraccion", "fecha", "grupo", "alcaldia", "colonia",
        F.coalesce("codigos_postales", F.array().cast("array<string>")).alias("codigos_postales"),
        F.when(own, lat).otherwise(F.col("plat")).alias("latitud"), F.when(own, lon).otherwise(F.col("plon")).alias("longitud"),
        F.when(own, F.lit("ticket")).when(F.col("plat").isNotNull(), F.lit("place")).alias("point_source"))
    return write_parquet(out, run_dir(spark, data_dir, "enrich_tickets"))


def ticket_hotspots(spark: SparkSession, data_dir: str, cell_deg: float = 0.01) -> DataFrame:
    """Current tickets per month of ticket date and grid cell of their coordinates.

    Cells are ``cell_deg`` degrees square (about 1 km here); points that are NULL, both
    zero or outside valid ranges, and tickets without a parseable date, are left out.
    One aggregation keyed by (month, cell); no ticket is compared with another.
    """
    cur = current_rows(spark, data_dir)
    lat, lon = F.col("latitud"), F.col("longitud")
    day = parse_ticket_date("fecha_infraccion")
    rows = cur.where(valid_point(lat, lon)).select(F.trunc(day, "month").alias("month"),
                                   F.floor(lat / F.lit(cell_deg)).alias("cell_lat"),
                                   F.floor(lon / F.lit(cell_deg)).alias("cell_lon"))
    counts = rows.where(F.col("month").isNotNull()).groupBy("month", "cell_lat", "cell_lon") \
                 .agg(F.count(F.lit(1)).alias("n"))
    return counts.select("month", "cell_lat", "cell_lon",
                         ((F.col("cell_lat") + 0.5) * F.lit(cell_deg)).alias("center_lat"),
                         ((F.col("cell_lon") + 0.5) * F.lit(cell_deg)).alias("center_lon"), "n")
