"""CSV record parsing of one text column, inside Spark.

A record is fields separated by commas; a field is either quoted with ``"`` (a doubled
``""`` inside stands for one quote) or unquoted without commas.  What follows a closing quote
up to the next comma belongs to the field, as common CSV readers have it.  The record is checked
against the whole grammar once; its fields are then pulled out with one regex.  Empty
fields become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED = r'"[^"]*(?:""[^"]*)*"'
FIELD = QUOTED + r'(?:[^",][^,]*)?|[^,"][^,]*|'
RECORD = r"^(?:,(?:" + FIELD + r"))+$"
EACH_FIELD = r",(" + FIELD + r")"


def is_well_formed(text: Column) -> Column:
    """False when a quoted field is left open."""
    return F.concat(F.lit(","), text).rlike(RECORD)


def fields(text: Column) -> Column:
    """Array of field values (NULL for empty); meaningful only for well-formed records."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(EACH_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = F.regexp_extract(f, "^" + QUOTED, 0)
        inner = F.regexp_replace(F.substr(quoted, F.lit(2), F.length(quoted) - 2), '""', '"')
        value = F.when(f.startswith('"'), F.concat(inner, F.substr(f, F.length(quoted) + 1))).otherwise(f)
        return F.nullif(value, F.lit(""))

    return F.transform(raw, lambda x: unquote(x))


def strip_one_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")
