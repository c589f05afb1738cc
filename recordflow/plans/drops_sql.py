"""Reference SQL (DuckDB) for the drop-load jobs.

DuckDB has no Latin-1 decoder, so lines are decoded byte by byte (byte value = code
point).  Its ``levenshtein`` counts bytes; the expected header names are plain ASCII, so
every non-ASCII character of a raw header is replaced by one ASCII control character
first -- it differs from every expected character just as the original does, which keeps
the code-point distance exact.
"""

from __future__ import annotations

from recordflow.config import DROP_HEADER, DROP_KEYWORD
from recordflow.plans.sqltext import current
from recordflow.sources.drops import LOADED_FROM

_HEX = "'0123456789ABCDEF'"


def _latin1(blob: str) -> str:
    byte = (f"((instr({_HEX}, substr(hex({blob}), 2 * i + 1, 1)) - 1) * 16 "
            f"+ instr({_HEX}, substr(hex({blob}), 2 * i + 2, 1)) - 1)")
    return f"array_to_string(list_transform(range(0, octet_length({blob})), lambda i: chr(CAST({byte} AS INTEGER))), '')"


_EXPECTED = ", ".join(f"({i}, '{n}')" for i, n in enumerate(DROP_HEADER))
_QUOTED = '"[^"]*(?:""[^"]*)*"'
_FIELD = _QUOTED + '(?:[^",][^,]*)?|[^,"][^,]*|'

_BASE = (
    f"dl AS (SELECT file_name, line_no, arrived_at, regexp_replace({_latin1('line')}, '\\r$', '') AS text "
    "FROM drop_lines), "
    "files AS (SELECT file_name, count(*) AS n_lines, min(arrived_at) AS arrived_at FROM dl GROUP BY 1), "
    f"tf AS (SELECT * FROM files WHERE suffix(file_name, '.csv') AND contains(file_name, '{DROP_KEYWORD}')), "
    "hl AS (SELECT d.file_name, string_split(d.text, ',') AS parts FROM dl d JOIN tf USING (file_name) "
    "WHERE d.line_no = 1), "
    "hdr AS (SELECT file_name, unnest(parts) AS raw_name, unnest(generate_series(1, len(parts))) AS position FROM hl), "
    f"exp AS (SELECT * FROM (VALUES {_EXPECTED}) e(idx, name)), "
    "m AS (SELECT h.file_name, h.position, h.raw_name, e.idx, e.name, "
    "levenshtein(regexp_replace(h.raw_name, '[^[:ascii:]]', chr(1), 'g'), e.name) AS d FROM hdr h, exp e), "
    "best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, position ORDER BY d, idx) AS k "
    "FROM m) WHERE k = 1), "
    "cnt AS (SELECT t.file_name, e.idx, e.name, count(b.position) AS c FROM tf t CROSS JOIN exp e "
    "LEFT JOIN best b ON b.file_name = t.file_name AND b.idx = e.idx GROUP BY 1, 2, 3), "
    "status AS (SELECT file_name, "
    "string_agg(name, ',' ORDER BY idx) FILTER (WHERE c = 0) AS missing, "
    "string_agg(name, ',' ORDER BY idx) FILTER (WHERE c >= 2) AS doubled FROM cnt GROUP BY 1), "
    "fs AS (SELECT t.file_name, CASE WHEN v.missing IS NOT NULL THEN 'missing: ' || v.missing "
    "WHEN v.doubled IS NOT NULL THEN 'collision: ' || v.doubled END AS reason, "
    "(SELECT count(*) FROM hdr h WHERE h.file_name = t.file_name) AS width FROM tf t JOIN status v USING (file_name)), "
    "acc AS (SELECT * FROM fs WHERE reason IS NULL), "
    "pos AS (SELECT file_name, " + ", ".join(
        f"max(position) FILTER (WHERE idx = {i}) AS p{i}" for i in range(len(DROP_HEADER)))
    + " FROM best GROUP BY 1), "
    "data AS (SELECT d.file_name, d.line_no, d.text, d.arrived_at, a.width, "
    f"regexp_full_match(',' || d.text, '(?:,(?:{_FIELD}))+') AS ok_form, "
    f"regexp_extract_all(',' || d.text, ',({_FIELD})', 1) AS raw_fields "
    "FROM dl d JOIN acc a USING (file_name) WHERE d.line_no > 1 AND d.text <> ''), "
    "parsed AS (SELECT *, CASE WHEN ok_form THEN len(raw_fields) END AS n_fields, "
    "list_transform(raw_fields, lambda f: nullif(CASE WHEN starts_with(f, '\"') "
    f"THEN replace(regexp_extract(f, '^\"((?:[^\"]|\"\")*)\"', 1), '\"\"', '\"') || regexp_extract(f, '^{_QUOTED}(.*)$', 1) "
    "ELSE f END, '')) AS fields FROM data)"
)


def _value(src: str) -> str:
    return f"fields[p{DROP_HEADER.index(src)}]"


def _typed(out: str, src: str) -> str:
    v = _value(src)
    if out == "anio_infraccion":
        return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END"
    if out in ("longitud", "latitud"):
        return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
                f"THEN TRY_CAST({v} AS DOUBLE) END")
    return v


INGEST_TICKET_DROPS_SQL = (
    f"WITH {_BASE} SELECT p.file_name AS source_file, p.line_no, "
    + ", ".join(f"{_typed(o, s)} AS {o}" for o, s in LOADED_FROM)
    + ", p.arrived_at AS loaded_at FROM parsed p JOIN pos USING (file_name) WHERE p.n_fields = p.width")

MATCH_DROP_HEADERS_SQL = (f"WITH {_BASE} SELECT file_name, CAST(position AS INTEGER) AS position, raw_name, "
                          "name AS expected_name, CAST(d AS INTEGER) AS distance FROM best")

MALFORMED_DROP_LINES_SQL = (
    f"WITH {_BASE} SELECT file_name AS source_file, line_no, text AS line_text, CAST(n_fields AS INTEGER) AS n_fields, "
    "CAST(width AS INTEGER) AS expected_fields FROM parsed WHERE n_fields IS NULL OR n_fields <> width")

DROP_FILE_MANIFEST_SQL = (
    f"WITH {_BASE}, pc AS (SELECT file_name, count(*) FILTER (WHERE n_fields = width) AS n_rows, "
    "count(*) FILTER (WHERE n_fields IS NULL OR n_fields <> width) AS n_bad FROM parsed GROUP BY 1) "
    "SELECT f.file_name, CASE WHEN tf.file_name IS NULL THEN 'skipped' WHEN fs.reason IS NULL THEN 'loaded' "
    "ELSE 'rejected' END AS status, CASE WHEN tf.file_name IS NULL THEN 'not a ticket file' ELSE fs.reason END AS reason, "
    "f.n_lines, CASE WHEN tf.file_name IS NOT NULL AND fs.reason IS NULL THEN coalesce(pc.n_rows, 0) ELSE 0 END AS n_rows, "
    "CASE WHEN tf.file_name IS NOT NULL AND fs.reason IS NULL THEN coalesce(pc.n_bad, 0) ELSE 0 END AS n_bad, "
    "f.arrived_at FROM files f LEFT JOIN tf USING (file_name) LEFT JOIN fs USING (file_name) "
    "LEFT JOIN pc USING (file_name)")

_TICKET_COLS = ", ".join(o for o, _ in LOADED_FROM)

UPSERT_LOADED_DROPS_SQL = (
    f"WITH {_BASE}, loaded AS (SELECT " + ", ".join(f"{_typed(o, s)} AS {o}" for o, s in LOADED_FROM)
    + ", p.file_name AS source_file, p.arrived_at AS loaded_at FROM parsed p JOIN pos USING (file_name) "
    "WHERE p.n_fields = p.width), "
    f"u AS (SELECT {_TICKET_COLS}, source_file, loaded_at FROM violations UNION ALL "
    f"SELECT {_TICKET_COLS}, source_file, loaded_at FROM loaded) "
    "SELECT * FROM (" + current("u") + ")")

DROP_SCHEMA_DRIFT_SQL = (
    f"WITH {_BASE}, dbl AS (SELECT file_name, count(*) FILTER (WHERE c >= 2) AS n_doubled, "
    "count(*) FILTER (WHERE c = 0) AS n_missing FROM cnt GROUP BY 1), "
    "per AS (SELECT file_name, count(*) AS n_fields, count(*) FILTER (WHERE d = 0) AS n_exact, "
    "count(*) FILTER (WHERE d > 0) AS n_inexact, list(idx ORDER BY position) AS idxs FROM best GROUP BY 1) "
    "SELECT per.file_name, tf.arrived_at, CAST(n_fields AS INTEGER) AS n_fields, CAST(n_exact AS INTEGER) AS n_exact, "
    "CAST(n_inexact AS INTEGER) AS n_inexact, CAST(n_missing AS INTEGER) AS n_missing, "
    "CAST(n_doubled AS INTEGER) AS n_doubled, idxs <> list_sort(idxs) AS reordered, "
    "CASE WHEN fs.reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status "
    "FROM per JOIN dbl USING (file_name) JOIN tf USING (file_name) JOIN fs USING (file_name)")
