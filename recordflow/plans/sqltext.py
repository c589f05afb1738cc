"""SQL text fragments (DuckDB dialect) for the reference queries beside the jobs.

They restate the normal forms and rules of ``recordflow.functions`` in SQL, so that a
job can be checked against an independent formulation over the same tables.
"""

from __future__ import annotations

from recordflow.config import TEXT_COLUMNS
from recordflow.functions.rules import BOROUGH_RULES, CATEGORY_RULES
from recordflow.functions.text import LATIN_BASE, LATIN_MARKED


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def f1(x: str) -> str:
    return f"translate(regexp_replace(upper({x}), '[.,!¡?¿]', '', 'g'), 'ÁÉÍÓÚ', 'AEIOU')"


def f2(x: str) -> str:
    return (f"translate(regexp_replace(upper({x}), '[.,!¡?¿©@#³$%&/()=]', '', 'g'), "
            f"'ÁÉÍÓÚÃ', 'AEIOUA')")


def f3(x: str) -> str:
    return f"translate(upper({x}), {_lit(LATIN_MARKED)}, {_lit(LATIN_BASE)})"


def fold(x: str) -> str:
    return f"translate(regexp_replace(upper({x}), '[.,!¡?¿]', '', 'g'), {_lit(LATIN_MARKED)}, {_lit(LATIN_BASE)})"


def parsed_date(x: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END, "
            f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END)")


def _rules(x: str, rules, pick, default: str = "NULL") -> str:
    arms = []
    for r in rules:
        cond = " OR ".join(f"contains({x}, {f2(_lit(p))})" for p in r[1])
        v = pick(r)
        arms.append(f"WHEN {cond} THEN {v if isinstance(v, int) else _lit(v)}")
    return "CASE " + " ".join(arms) + f" ELSE {default} END"


def borough(x: str) -> str:
    return _rules(x, BOROUGH_RULES, lambda r: r[2])


def borough_no(x: str) -> str:
    return _rules(x, BOROUGH_RULES, lambda r: r[0])


def group(x: str) -> str:
    return _rules(x, CATEGORY_RULES, lambda r: r[2], "'OTROS'")


def group_no(x: str) -> str:
    return _rules(x, CATEGORY_RULES, lambda r: r[0])


def split_of(key: str, threshold: str = "cccccccd") -> str:
    return (f"CASE WHEN substr(md5('20:' || coalesce({key}, '')), 1, 8) < '{threshold}' "
            f"THEN 'train' ELSE 'test' END")


def cleaned(source: str = "violations", extra: str = "") -> str:
    """SELECT of the cleaned ticket rows (plus ``extra`` select items)."""
    texts = ", ".join(f"{f1(c)} AS {c}" for c in TEXT_COLUMNS)
    d = parsed_date("fecha_infraccion")
    more = f", {extra}" if extra else ""
    return (f"SELECT id_infraccion, {d} AS fecha_infraccion, anio_infraccion, {texts}, "
            f"CAST(day({d}) AS INTEGER) AS dia, CAST(month({d}) AS INTEGER) AS mes_numero{more} FROM {source}")


def current(source: str = "violations") -> str:
    """SELECT of the current row per ticket id, with version and copy counts."""
    from recordflow.config import TICKET_COLUMNS
    cols = ", ".join(TICKET_COLUMNS)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in TICKET_COLUMNS)
    return (f"SELECT {cols}, n_versions, n_copies FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY id_infraccion ORDER BY loaded_at DESC, "
            f"source_file DESC, {order}) AS _rn, "
            f"count(*) OVER (PARTITION BY id_infraccion) AS n_copies FROM {source} "
            f"WHERE id_infraccion IS NOT NULL) t "
            f"JOIN (SELECT id_infraccion AS _id, count(*) AS n_versions FROM (SELECT DISTINCT {cols} FROM {source} "
            f"WHERE id_infraccion IS NOT NULL) GROUP BY 1) v ON v._id = t.id_infraccion WHERE _rn = 1")


def imputed() -> str:
    """SELECT of the cleaned, split and mode-imputed rows (modes and shares from train)."""
    base = cleaned(extra=f"{split_of('id_infraccion')} AS split")
    shares = ", ".join(
        f"(count(*) FILTER (WHERE split = 'train' AND {c} IS NULL))::DOUBLE / "
        f"nullif(count(*) FILTER (WHERE split = 'train'), 0) AS s_{c}" for c in TEXT_COLUMNS)
    modes = ", ".join(
        f"(SELECT {c} FROM c WHERE split = 'train' AND {c} IS NOT NULL GROUP BY {c} "
        f"ORDER BY count(*) DESC, {c} LIMIT 1) AS m_{c}" for c in TEXT_COLUMNS)
    fills = ", ".join(f"CASE WHEN s.s_{c} <= 0.7 THEN coalesce(c.{c}, m.m_{c}) ELSE c.{c} END AS {c}"
                      for c in TEXT_COLUMNS)
    return (f"WITH c AS ({base}), s AS (SELECT {shares} FROM c), m AS (SELECT {modes}) "
            f"SELECT c.id_infraccion, c.fecha_infraccion, c.anio_infraccion, {fills}, c.dia, c.mes_numero, c.split "
            f"FROM c, s, m")
