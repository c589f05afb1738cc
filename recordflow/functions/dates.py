"""Ticket date parsing: ``d/M/yyyy`` first, then ISO ``yyyy-MM-dd``, whole text only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _dmy(c: Column) -> Column:
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def _iso(c: Column) -> Column:
    return F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_ticket_date(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_dmy(c), _iso(c))


def ticket_date_format(c) -> Column:
    """Name of the first format that yields a valid date, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(_dmy(c).isNotNull(), F.lit("d/M/yyyy"))
             .when(_iso(c).isNotNull(), F.lit("yyyy-MM-dd")))


def spanish_month(ts) -> Column:
    from recordflow.config import SPANISH_MONTHS
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.try_element_at(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.month(ts))
