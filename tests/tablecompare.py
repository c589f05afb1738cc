"""Compare a Spark result with rows from DuckDB as multisets, doubles to 9 digits."""

from __future__ import annotations

import datetime
import math
from collections import Counter

TABLES = ["violations", "drop_lines", "incident_points", "postal_lines", "chat_turns", "intent_examples",
          "lookup_requests"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return float(f"{float(v):.9g}") if v != int(v) else int(v)
    return v


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    cols = spark_df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in spark_df.collect())
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra = list((got - want).items())[:3]
    lack = list((want - got).items())[:3]
    return False, (f"spark {sum(got.values())} rows, reference {sum(want.values())}; "
                   f"only in spark: {extra}; only in reference: {lack}")
