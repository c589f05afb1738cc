"""Reference SQL (DuckDB) for the jobs that follow tickets and plates through time."""

from __future__ import annotations

from recordflow.config import PLATE_PLACEHOLDERS, TICKET_COLUMNS
from recordflow.plans import sqltext as q

_FACTS = [c for c in TICKET_COLUMNS if c not in ("source_file", "loaded_at")]

TICKET_VERSION_HISTORY_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY id_infraccion, loaded_at ORDER BY source_file DESC, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in TICKET_COLUMNS) + ") AS _k FROM violations WHERE id_infraccion IS NOT NULL), "
    "l AS (SELECT *, row_number() OVER w AS _i, " + ", ".join(f"lag({c}) OVER w AS p_{c}" for c in _FACTS)
    + " FROM r WHERE _k = 1 WINDOW w AS (PARTITION BY id_infraccion ORDER BY loaded_at)), "
    "s AS (SELECT * FROM l WHERE _i = 1 OR " + " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in _FACTS) + ") "
    "SELECT row_number() OVER v AS version_no, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to, "
    + ", ".join(_FACTS) + " FROM s WINDOW v AS (PARTITION BY id_infraccion ORDER BY loaded_at)")

PLATE_CATEGORY_HISTORY_SQL = (
    f"WITH c AS ({q.current()}), r AS (SELECT upper(trim(placa, ' ')) AS placa, {q.parsed_date('fecha_infraccion')} AS fecha, "
    f"id_infraccion, {q.group(q.f2('categoria'))} AS grupo FROM c), "
    "k AS (SELECT * FROM r WHERE fecha IS NOT NULL AND placa <> '' AND placa NOT IN ("
    + ", ".join(f"'{p}'" for p in PLATE_PLACEHOLDERS) + ")) "
    "SELECT placa, row_number() OVER w AS position, id_infraccion, fecha, grupo, lag(grupo) OVER w AS previous_grupo, "
    "date_diff('day', lag(fecha) OVER w, fecha) AS days_since_previous, count(*) OVER (PARTITION BY placa) AS n_tickets "
    "FROM k WINDOW w AS (PARTITION BY placa ORDER BY fecha, id_infraccion)")
