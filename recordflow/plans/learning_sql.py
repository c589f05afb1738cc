"""Reference SQL (DuckDB) for the encoding, label and feature jobs."""

from __future__ import annotations

from recordflow.config import MODEL_INPUTS
from recordflow.plans import sqltext as q

_FREQ = [c + "_freq" for c in MODEL_INPUTS]


def _train_share_joins(src: str) -> tuple[str, str]:
    ctes = ", ".join(
        f"s_{c} AS (SELECT {c} AS v, count(*)::DOUBLE / (SELECT count(*) FROM {src} WHERE split = 'train') AS share "
        f"FROM {src} WHERE split = 'train' GROUP BY {c})" for c in MODEL_INPUTS)
    joins = " ".join(f"LEFT JOIN s_{c} ON i.{c} IS NOT DISTINCT FROM s_{c}.v" for c in MODEL_INPUTS)
    return ctes, joins


_CTES, _JOINS = _train_share_joins("i")

FREQUENCY_ENCODE_SQL = (
    f"WITH i AS ({q.imputed()}), {_CTES} SELECT i.id_infraccion, i.split, i.dia, i.categoria, "
    + ", ".join(f"coalesce(s_{c}.share, 0.0) AS {c}_freq" for c in MODEL_INPUTS) + f" FROM i {_JOINS}")


def _self_share(c: str) -> str:
    return f"count(*) OVER (PARTITION BY {c})::DOUBLE / count(*) OVER ()"


FREQUENCY_REPLACE_SQL = (f"WITH c AS ({q.cleaned()}) SELECT id_infraccion, "
                         + ", ".join(f"CASE WHEN {c} IS NOT NULL THEN {_self_share(c)} END AS {c}" for c in MODEL_INPUTS)
                         + " FROM c")

SELF_FREQUENCY_SQL = (f"WITH c AS ({q.cleaned()}) SELECT id_infraccion, {', '.join(MODEL_INPUTS)}, "
                      + ", ".join(f"{_self_share(c)} AS {c}_freq" for c in MODEL_INPUTS) + " FROM c")

_LABELS = ("SELECT categoria, CASE WHEN n_train > 0 THEN (row_number() OVER (PARTITION BY n_train > 0 "
           "ORDER BY n_train DESC, categoria) - 1)::DOUBLE END AS label, n_train, n_test FROM "
           "(SELECT categoria, count(*) FILTER (WHERE split = 'train') AS n_train, "
           "count(*) FILTER (WHERE split = 'test') AS n_test FROM i WHERE categoria IS NOT NULL GROUP BY 1)")

INDEX_LABELS_SQL = f"WITH i AS ({q.imputed()}) {_LABELS}"

BUILD_FEATURE_TABLE_SQL = (
    f"WITH i AS ({q.imputed()}), {_CTES}, l AS ({_LABELS}), e AS (SELECT i.id_infraccion, i.split, i.dia, i.categoria, "
    + ", ".join(f"coalesce(s_{c}.share, 0.0) AS {c}_freq" for c in MODEL_INPUTS) + f" FROM i {_JOINS}) "
    "SELECT e.id_infraccion, e.split, l.label, [" + ", ".join(f"e.{c}" for c in _FREQ) + ", e.dia::DOUBLE] AS features "
    "FROM e LEFT JOIN l ON e.categoria = l.categoria WHERE e.dia IS NOT NULL AND (e.split = 'test' OR l.label IS NOT NULL)")
