"""Reference SQL (DuckDB, tables as views under their names) for the ticket-table jobs."""

from __future__ import annotations

from recordflow.config import MODEL_INPUTS, PLATE_PLACEHOLDERS, SPANISH_MONTHS, TEXT_COLUMNS, TICKET_COLUMNS
from recordflow.plans import sqltext as q

_ALL = TICKET_COLUMNS

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) AS n_rows, (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / nullif(count(*), 0) AS null_share "
    f"FROM violations" for i, c in enumerate(_ALL))

NULL_PROFILE_BY_SOURCE_SQL = " UNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"(count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_share FROM violations GROUP BY source_file"
    for c in _ALL if c not in ("source_file", "loaded_at"))

IMPUTABLE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, s AS null_share, s <= 0.7 AS imputable, s > 0 AND s <= 0.6 AS imputable_notebook "
    f"FROM (SELECT (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / nullif(count(*), 0) AS s FROM violations)"
    for c in TEXT_COLUMNS)

_CLEAN = q.cleaned()

COLUMN_MODES_SQL = f"WITH c AS ({_CLEAN}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT {c} FROM c WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode, "
    f"coalesce((SELECT count(*) FROM c WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), 0) AS n_mode, "
    f"(SELECT count({c}) FROM c) AS n_non_null" for c in TEXT_COLUMNS)

VALUE_SHARES_SQL = f"WITH c AS ({_CLEAN}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM c) AS share "
    f"FROM c GROUP BY {c}" for c in MODEL_INPUTS)

TOP_VALUES_SQL = f"WITH c AS ({_CLEAN}), v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM c WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in MODEL_INPUTS + ["categoria"]) + ") SELECT column_name, rank, value, n FROM (SELECT *, " \
    "CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank FROM v) WHERE rank <= 10"

_COLS = ", ".join(_ALL)
KEY_COUNTS_SQL = (
    "SELECT count(*) AS n_rows, count(DISTINCT id_infraccion) AS n_ids, "
    "count(*) FILTER (WHERE id_infraccion IS NULL) AS n_null_ids, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {_COLS} FROM violations)) AS n_distinct_rows, "
    "(SELECT count(*) FROM (SELECT id_infraccion FROM violations WHERE id_infraccion IS NOT NULL "
    "GROUP BY 1 HAVING count(*) > 1)) AS n_repeated_ids FROM violations")

RAW_SPELLINGS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n, min(loaded_at) AS first_loaded_at, "
    f"{q.f1(c)} AS normalised FROM violations WHERE {c} IS NOT NULL GROUP BY {c}" for c in ("colonia", "alcaldia"))

TEXT_NORMAL_FORMS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, raw, {q.f1('raw')} AS f1, {q.f2('raw')} AS f2, {q.f3('raw')} AS f3 "
    f"FROM (SELECT DISTINCT {c} AS raw FROM violations WHERE {c} IS NOT NULL)"
    for c in ("colonia", "alcaldia", "categoria", "color", "marca_general"))

PARSE_TICKET_DATES_SQL = (
    f"SELECT raw, {q.parsed_date('raw')} AS parsed, "
    "CASE WHEN regexp_full_match(raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(raw, '%d/%m/%Y') IS NOT NULL "
    "THEN 'd/M/yyyy' WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(raw, '%Y-%m-%d') IS NOT NULL "
    "THEN 'yyyy-MM-dd' END AS format, n FROM (SELECT fecha_infraccion AS raw, count(*) AS n FROM violations GROUP BY 1)")

CANONICAL_BOROUGH_SQL = (
    f"SELECT normalised, {q.borough_no('normalised')} AS rule_no, {q.borough('normalised')} AS borough, n "
    f"FROM (SELECT {q.f2('alcaldia')} AS normalised, count(*) AS n FROM violations GROUP BY 1) "
    f"WHERE {q.borough_no('normalised')} IS NOT NULL")

CATEGORY_GROUP_SQL = (
    f"SELECT normalised, {q.group_no('normalised')} AS rule_no, {q.group('normalised')} AS grupo, n "
    f"FROM (SELECT {q.f2('categoria')} AS normalised, count(*) AS n FROM violations GROUP BY 1)")

BOROUGH_GROUP_COUNTS_SQL = (
    f"WITH r AS (SELECT {q.borough(q.f2('alcaldia'))} AS borough, {q.group(q.f2('categoria'))} AS grupo FROM violations), "
    "g AS (SELECT borough, grupo, count(*) AS n FROM r WHERE borough IS NOT NULL GROUP BY 1, 2) "
    "SELECT borough, grupo, n, n::DOUBLE / sum(n) OVER (PARTITION BY borough) AS share_in_borough FROM g")

CURRENT_TICKETS_SQL = q.current()

MONTHLY_CATEGORY_COUNTS_SQL = (
    f"WITH c AS ({q.current()}), d AS (SELECT {q.parsed_date('fecha_infraccion')} AS day, "
    f"{q.group(q.f2('categoria'))} AS grupo, loaded_at FROM c) "
    "SELECT CAST(date_trunc('month', day) AS DATE) AS month, grupo, count(*) AS n, "
    "count(*) FILTER (WHERE loaded_at > CAST(day + INTERVAL 45 DAY AS TIMESTAMP)) AS n_late "
    "FROM d WHERE day IS NOT NULL GROUP BY 1, 2")

SPLIT_TRAIN_TEST_SQL = f"SELECT *, {q.split_of('id_infraccion')} AS split FROM violations"

CLEAN_TICKETS_SQL = _CLEAN

IMPUTE_TICKET_MODES_SQL = q.imputed()

CATEGORY_SHARES_SQL = (f"WITH i AS ({q.imputed()}) SELECT categoria, count(*) AS n, "
                       "count(*)::DOUBLE / (SELECT count(*) FROM i) AS share FROM i GROUP BY categoria")

SAMPLE_IMPUTE_SQL = (
    f"WITH c AS ({q.cleaned(extra=q.split_of('id_infraccion') + ' AS split')}) " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, "
        f"(SELECT {c} FROM (SELECT DISTINCT {c} FROM c WHERE split = 'train' AND {c} IS NOT NULL) "
        f"ORDER BY md5('20:{c}:' || {c}) LIMIT 1) AS fill_value, "
        f"(SELECT count(DISTINCT {c}) FROM c WHERE split = 'train') AS n_candidates, "
        f"CASE WHEN (SELECT count(DISTINCT {c}) FROM c WHERE split = 'train') > 0 "
        f"THEN (SELECT count(*) FROM c WHERE {c} IS NULL) ELSE 0 END AS n_filled" for c in TEXT_COLUMNS))

AREA_CATEGORY_STATS_SQL = (
    f"WITH i AS ({q.imputed()}), a AS (SELECT alcaldia, colonia, categoria, count(*) AS n FROM i "
    "WHERE alcaldia IS NOT NULL AND colonia IS NOT NULL GROUP BY 1, 2, 3), "
    "t AS (SELECT alcaldia, colonia, sum(n) AS area_rows FROM a GROUP BY 1, 2) "
    "SELECT a.alcaldia, a.colonia, rank, categoria, n, n::DOUBLE / area_rows AS share, area_rows FROM "
    "(SELECT *, CAST(row_number() OVER (PARTITION BY alcaldia, colonia ORDER BY n DESC, categoria) AS INTEGER) AS rank "
    "FROM a WHERE categoria IS NOT NULL) a JOIN t USING (alcaldia, colonia) WHERE rank <= 3")

TOP_STREETS_BY_BOROUGH_SQL = (
    f"WITH r AS (SELECT {q.borough(q.f2('alcaldia'))} AS borough, {q.f1('calle1')} AS calle1 FROM violations), "
    "g AS (SELECT borough, calle1, count(*) AS n FROM r WHERE borough IS NOT NULL AND calle1 IS NOT NULL GROUP BY 1, 2) "
    "SELECT borough, rank, calle1, n FROM (SELECT *, CAST(row_number() OVER (PARTITION BY borough ORDER BY n DESC, "
    "calle1) AS INTEGER) AS rank FROM g) WHERE rank <= 20")

_PLACEHOLDERS = ", ".join(f"'{p}'" for p in PLATE_PLACEHOLDERS)
REPEAT_OFFENDER_PLATES_SQL = (
    f"WITH c AS ({q.current()}), r AS (SELECT upper(trim(placa)) AS placa, {q.parsed_date('fecha_infraccion')} AS d, "
    f"{q.group(q.f2('categoria'))} AS grupo FROM c), "
    f"f AS (SELECT * FROM r WHERE placa IS NOT NULL AND placa <> '' AND placa NOT IN ({_PLACEHOLDERS})), "
    "g AS (SELECT placa, grupo, count(*) AS k FROM f GROUP BY 1, 2) "
    "SELECT placa, count(*) AS n_tickets, min(d) AS first_date, max(d) AS last_date, "
    "(SELECT grupo FROM g WHERE g.placa = f.placa ORDER BY k DESC, grupo LIMIT 1) AS top_grupo "
    "FROM f GROUP BY placa HAVING count(*) >= 3")

REQUEST_CALENDAR_SQL = (
    "SELECT request_id, CAST(day(requested_at) AS INTEGER) AS dia, "
    f"([{', '.join(repr(m) for m in SPANISH_MONTHS)}])[month(requested_at)] AS mes FROM lookup_requests")
