"""Reference SQL (DuckDB) for the session and utterance-feature jobs."""

from __future__ import annotations

SESSIONIZE_TURNS_SQL = (
    "WITH d AS (SELECT DISTINCT conv_id, turn, ts, sender FROM chat_turns), "
    "p AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 60 MINUTE THEN 1 ELSE 0 END "
    "AS new FROM d WINDOW w AS (PARTITION BY conv_id ORDER BY ts, turn)), "
    "s AS (SELECT *, sum(new) OVER (PARTITION BY conv_id ORDER BY ts, turn ROWS BETWEEN UNBOUNDED PRECEDING AND "
    "CURRENT ROW) AS session_no FROM p) "
    "SELECT conv_id, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start, max(ts) AS session_end, "
    "count(*) AS n_turns, count(*) FILTER (WHERE sender = 'user') AS n_user_turns FROM s GROUP BY 1, 2")

UTTERANCE_FEATURES_SQL = (
    "WITH t AS (SELECT DISTINCT text FROM intent_examples), "
    "k AS (SELECT text, unnest(string_split_regex(lower(text), '\\s+')) AS tok FROM t), "
    "w AS (SELECT text, 'w:' || tok AS feature FROM k WHERE tok <> ''), "
    "i AS (SELECT text, tok, unnest(range(1, length(tok) + 1)) AS s FROM k WHERE tok <> ''), "
    "c AS (SELECT text, 'c:' || substring(tok, s, n) AS feature FROM "
    "(SELECT text, tok, s, unnest(range(1, least(4, length(tok) - s + 1) + 1)) AS n FROM i)) "
    "SELECT text, feature, count(*) AS count FROM (SELECT * FROM w UNION ALL SELECT * FROM c) GROUP BY 1, 2")
