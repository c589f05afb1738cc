"""The drop load against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.config import DROP_HEADER, DROP_KEYWORD
from recordflow.plans import drops
from recordflow.runtime import read_table
from recordflow.sources.csvline import fields, is_well_formed
from tests.brute import levenshtein, parse_csv_line


def _python_load(spark, data_dir):
    files = defaultdict(list)
    for r in read_table(spark, data_dir, "drop_lines").collect():
        text = bytes(r["line"]).decode("latin-1")
        files[r["file_name"]].append((r["line_no"], text[:-1] if text.endswith("\r") else text, r["arrived_at"]))
    out, manifest = {}, {}
    for name, lines in files.items():
        lines.sort()
        if not (name.endswith(".csv") and DROP_KEYWORD in name):
            manifest[name] = ("skipped", "not a ticket file", len(lines), 0, 0)
            continue
        header = lines[0][1].split(",")
        mapped = [min((levenshtein(h, e), i) for i, e in enumerate(DROP_HEADER))[1] for h in header]
        counts = Counter(mapped)
        missing = [e for i, e in enumerate(DROP_HEADER) if counts[i] == 0]
        doubled = [e for i, e in enumerate(DROP_HEADER) if counts[i] >= 2]
        if missing or doubled:
            reason = ("missing: " + ",".join(missing)) if missing else ("collision: " + ",".join(doubled))
            manifest[name] = ("rejected", reason, len(lines), 0, 0)
            continue
        pos = {DROP_HEADER[i]: p for p, i in enumerate(mapped)}
        n_rows = n_bad = 0
        for line_no, text, arrived in lines[1:]:
            if text == "":
                continue
            f = parse_csv_line(text)
            if f is None or len(f) != len(header):
                n_bad += 1
                continue
            n_rows += 1
            out[(name, line_no)] = {"id_infraccion": f[pos["id_infraccion"]] or None,
                                    "calle1": f[pos["en_la_calle"]] or None, "color": f[pos["Color"]] or None,
                                    "loaded_at": arrived}
        manifest[name] = ("loaded", None, len(lines), n_rows, n_bad)
    return out, manifest


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_load_and_manifest_equal_python(spark, which, request):
    data_dir = request.getfixturevalue(which)
    want_rows, want_manifest = _python_load(spark, data_dir)
    got = {(r["source_file"], r["line_no"]): {k: r[k] for k in ("id_infraccion", "calle1", "color", "loaded_at")}
           for r in drops.ingest_ticket_drops(spark, data_dir).collect()}
    assert got == want_rows
    man = {r["file_name"]: (r["status"], r["reason"], r["n_lines"], r["n_rows"], r["n_bad"])
           for r in drops.drop_file_manifest(spark, data_dir).collect()}
    assert man == want_manifest
    bad = drops.malformed_drop_lines(spark, data_dir).collect()
    assert len(bad) == sum(m[4] for m in want_manifest.values())


def test_header_matches_keep_raw_names(spark, medium):
    rows = drops.match_drop_headers(spark, medium).collect()
    for r in rows:
        assert r["distance"] == levenshtein(r["raw_name"], r["expected_name"])
        best = min(levenshtein(r["raw_name"], e) for e in DROP_HEADER)
        assert r["distance"] == best


def test_upsert_is_idempotent(spark, small):
    once = drops.upsert_loaded_drops(spark, small)
    state = once
    new_rows = drops.drop_load(spark, small).rows().drop("line_no")
    twice = drops.merge_current(state, new_rows)
    cols = once.columns
    assert Counter(tuple(r[c] for c in cols) for r in once.collect()) == \
           Counter(tuple(r[c] for c in cols) for r in twice.collect())


def test_fields_equal_those_of_the_csv_module(spark):
    rng = random.Random(6)
    # Made-up lines that put quotes, commas and blanks everywhere.
    lines = sorted({"".join(rng.choices('"",, ab', k=rng.randrange(12))) for _ in range(3000)} | {'"a" ,x', '"a""b,c', '"a,""b"c"d,e', 'x"y",z', '"' + "a" * 20_000 + '",b'})
    frame = spark.createDataFrame([(line,) for line in lines if line], "text string")
    found = {r["text"]: r["fields"] if r["good"] else None for r in frame.select("text", is_well_formed(F.col("text")).alias("good"), fields(F.col("text")).alias("fields")).collect()}
    for line, values in found.items():
        try:
            expected = [value or None for value in next(csv.reader([line], strict=False))]
        except csv.Error:
            expected = None
        # The module takes an open quote to the end of the input; a marker after the line shows whether it did.
        if "\0" in "".join(next(csv.reader([line + "\n", "\0"]))):
            expected = None
        assert values == expected, line
