"""Ticket CSV drops stored line by line (``file_name, line_no, line, arrived_at``).

The load works per file, as a set of Spark jobs over all files at once:

1. keep ``.csv`` files whose name holds the ticket keyword;
2. decode Latin-1, drop one trailing CR;
3. map every header field to the nearest expected name (case-sensitive Levenshtein,
   earlier expected name on ties), all inside one expression per field;
4. reject a file whole when an expected name gets no header or two;
5. parse the data lines of accepted files as CSV, keep lines with the header's field
   count, and place each field under its expected name.

Only per-file facts (a header mapping) are joined back to the lines; no file's lines
pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.config import DROP_HEADER, DROP_KEYWORD
from recordflow.runtime import materialise
from recordflow.sources.csvline import fields, is_well_formed, strip_one_cr

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Where each loaded column comes from (expected drop name), in output order.
LOADED_FROM = [
    ("id_infraccion", "id_infraccion"), ("fecha_infraccion", "fecha_infraccion"),
    ("anio_infraccion", "ao_infraccion"), ("mes", "mes"), ("categoria", "categoria"),
    ("articulo", "articulo"), ("fraccion", "fraccion"), ("inciso", "inciso"),
    ("parrafo", "parrafo"), ("placa", "placa"), ("color", "Color"),
    ("marca_general", "marca_general"), ("submarca", "submarca"), ("calle1", "en_la_calle"),
    ("calle2", "entre_calle"), ("calle3", "y_calle"), ("colonia", "colonia"),
    ("alcaldia", "alcaldia"), ("longitud", "longitud"), ("latitud", "latitud"),
]
LOADED_COLUMNS = ["source_file", "line_no"] + [c for c, _ in LOADED_FROM] + ["loaded_at"]
MALFORMED_COLUMNS = ["source_file", "line_no", "line_text", "n_fields", "expected_fields"]


def is_ticket_file(name: Column) -> Column:
    return name.endswith(".csv") & name.contains(DROP_KEYWORD)


def decoded(lines: DataFrame) -> DataFrame:
    """Lines with ``text``: Latin-1 decoded, one trailing CR removed."""
    return lines.withColumn("text", strip_one_cr(F.decode(F.col("line"), "ISO-8859-1")))


def nearest_expected(raw: Column, names: list[str] = DROP_HEADER) -> Column:
    """Struct ``(distance, idx, name)`` of the nearest expected name; earlier name wins ties."""
    options = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(n).alias("name")) for i, n in enumerate(names)])
    scored = F.transform(options, lambda o: F.struct(F.levenshtein(raw, o["name"]).alias("distance"),
                                                     o["idx"].alias("idx"), o["name"].alias("name")))
    return F.array_min(scored)


def header_fields(lines: DataFrame) -> DataFrame:
    """``(file_name, position, raw_name, expected_name, expected_idx, distance)`` per header field."""
    heads = decoded(lines.where((F.col("line_no") == 1) & is_ticket_file(F.col("file_name"))))
    exploded = heads.select("file_name", F.posexplode(F.split(F.col("text"), ",", -1)).alias("pos", "raw_name"))
    best = exploded.withColumn("m", nearest_expected(F.col("raw_name")))
    return best.select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "raw_name",
                       F.col("m.name").alias("expected_name"), F.col("m.idx").alias("expected_idx"),
                       F.col("m.distance").cast("int").alias("distance"))


def header_status(headers: DataFrame) -> DataFrame:
    """Per ticket file: ``status``, ``reason``, header width and ``source_pos`` (the header
    position feeding each expected name, in expected order)."""
    names = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(n).alias("name")) for i, n in enumerate(DROP_HEADER)])
    per = headers.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("width"),
        F.map_from_entries(F.collect_list(F.struct("position", "expected_idx"))).alias("pos_to_idx"))
    hits = F.map_values(F.col("pos_to_idx"))

    def count_of(e: Column) -> Column:
        return F.size(F.filter(hits, lambda h: h == e["idx"]))

    missing = F.transform(F.filter(names, lambda e: count_of(e) == 0), lambda e: e["name"])
    doubled = F.transform(F.filter(names, lambda e: count_of(e) >= 2), lambda e: e["name"])
    reason = (F.when(F.size(missing) > 0, F.concat(F.lit("missing: "), F.array_join(missing, ",")))
               .when(F.size(doubled) > 0, F.concat(F.lit("collision: "), F.array_join(doubled, ","))))
    source_pos = F.transform(names, lambda e: F.array_min(
        F.transform(F.filter(F.map_entries(F.col("pos_to_idx")), lambda kv: kv["value"] == e["idx"]),
                    lambda kv: kv["key"])))
    return per.select("file_name", "width",
                      F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
                      reason.alias("reason"), source_pos.alias("source_pos"))


def parsed_data_lines(lines: DataFrame, status_table: DataFrame) -> DataFrame:
    """Non-empty data lines of accepted files with their parse: ``ok``, ``n_fields``, ``fields``."""
    accepted = status_table.where(F.col("status") == "loaded").select("file_name", "width", "source_pos")
    data = decoded(lines.where((F.col("line_no") > 1) & is_ticket_file(F.col("file_name"))))
    data = data.where(F.col("text") != "").join(accepted, "file_name")
    good_form = is_well_formed(F.col("text"))
    vals = fields(F.col("text"))
    return data.select(
        "file_name", "line_no", "text", "arrived_at", "width", "source_pos",
        F.when(good_form, F.size(vals)).cast("int").alias("n_fields"),
        F.when(good_form, vals).alias("fields"))


def _field(name: str) -> Column:
    idx = DROP_HEADER.index(name)
    pos = F.try_element_at(F.col("source_pos"), F.lit(idx + 1))
    return F.try_element_at(F.col("fields"), pos)


def _is_good() -> Column:
    return F.coalesce(F.col("n_fields") == F.col("width"), F.lit(False))


def _ticket_columns() -> list[Column]:
    cols = [F.col("file_name").alias("source_file"), F.col("line_no")]
    for out, src in LOADED_FROM:
        v = _field(src)
        if out == "anio_infraccion":
            v = F.when(v.rlike(INT_PATTERN), v.try_cast("int"))
        elif out in ("longitud", "latitud"):
            v = F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
        cols.append(v.alias(out))
    cols.append(F.col("arrived_at").alias("loaded_at"))
    return cols


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the ticket table from well-formed lines with the header's field count."""
    return parsed.where(_is_good()).select(*_ticket_columns())


def _malformed_columns() -> list[Column]:
    return [F.col("text").alias("line_text"), F.col("n_fields"), F.col("width").cast("int").alias("expected_fields")]


def malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(~_is_good()).select(F.col("file_name").alias("source_file"), "line_no", *_malformed_columns())


def manifest(lines: DataFrame, status_table: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per delivered file: status, reason and line, row and bad-line counts."""
    files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"),
                                           F.min("arrived_at").alias("arrived_at"))
    counts = parsed.groupBy("file_name").agg(
        F.count_if(_is_good()).alias("n_rows"), F.count_if(~_is_good()).alias("n_bad"))
    out = files.join(status_table.select("file_name", "status", "reason"), "file_name", "left") \
               .join(counts, "file_name", "left")
    ticket = is_ticket_file(F.col("file_name"))
    status = F.when(~ticket, F.lit("skipped")).otherwise(F.coalesce(F.col("status"), F.lit("rejected")))
    reason = (F.when(~ticket, F.lit("not a ticket file"))
               .otherwise(F.when(F.col("status").isNull(), F.lit("missing: " + ",".join(DROP_HEADER)))
                           .otherwise(F.col("reason"))))
    loaded = status == "loaded"
    return out.select("file_name", status.alias("status"), reason.alias("reason"),
                      F.col("n_lines").cast("bigint"),
                      F.when(loaded, F.coalesce(F.col("n_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
                      F.when(loaded, F.coalesce(F.col("n_bad"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_bad"),
                      "arrived_at")


class DropLoad:
    """The pieces of one load over a set of drop lines, built lazily and shared.

    With ``keep_headers`` the header table is written at once.  It has one row for each file, so
    Spark then knows its size and can broadcast it to the lines.
    """

    def __init__(self, lines: DataFrame, keep_headers: bool = False) -> None:
        self.lines = lines
        self.headers = header_fields(lines)
        self.status = header_status(self.headers)
        if keep_headers:
            self.status = materialise(self.status)
        self.parsed = parsed_data_lines(lines, self.status)

    def rows(self) -> DataFrame:
        return loaded_rows(self.parsed)

    def all_lines(self, good: str) -> DataFrame:
        """Tickets and malformed lines in one table; the column named ``good`` tells them apart."""
        text, *sizes = _malformed_columns()
        return self.parsed.select(*_ticket_columns(), F.when(~_is_good(), text).alias("line_text"), *sizes, _is_good().alias(good))

    def rejected(self) -> DataFrame:
        return (self.status.where(F.col("status") == "rejected").select("file_name", "reason")
                .join(self.lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")), "file_name"))

    def malformed(self) -> DataFrame:
        return malformed_lines(self.parsed)

    def manifest(self) -> DataFrame:
        return manifest(self.lines, self.status, self.parsed)
