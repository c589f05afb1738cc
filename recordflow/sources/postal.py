"""The postal directory file: a title line, a header line, then CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.sources.csvline import fields, is_well_formed

# Directory columns, named by position whatever the header line says.
POSTAL_COLUMNS = ["codigo_postal", "estado", "alcaldia", "ciudad", "tipo", "colonia", "clave"]


def parse_postal_lines(lines: DataFrame, first_data_line: int = 3) -> DataFrame:
    """``(line_no, codigo_postal, ..., clave)`` as text; malformed or short lines left out."""
    data = lines.where((F.col("line_no") >= first_data_line) & (F.col("line") != ""))
    parsed = data.select("line_no", F.when(is_well_formed(F.col("line")), fields(F.col("line"))).alias("f"))
    ok = parsed.where(F.size("f") == len(POSTAL_COLUMNS))
    return ok.select("line_no", *[F.try_element_at("f", F.lit(i + 1)).alias(c) for i, c in enumerate(POSTAL_COLUMNS)])
