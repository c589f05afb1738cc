"""Drop files on disk read back as the line table, batch and stream."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

from recordflow.runtime import read_table
from recordflow.sources.drops import DropLoad
from recordflow.sources.files import drop_lines_from_files, drop_lines_stream
from recordflow.streaming import drops as drop_stream


def _write_files(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = defaultdict(list)
    for r in read_table(spark, data_dir, "drop_lines").collect():
        files[r["file_name"]].append((r["line_no"], bytes(r["line"])))
    for name, lines in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"\n".join(b for _, b in sorted(lines)) + b"\n")
    # Made up for the test: a file that is not a CSV drop.
    with open(os.path.join(folder, "notes.txt"), "wb") as fh:
        fh.write(b"not a drop\n")
    return folder, files


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_files_give_the_same_lines_and_load(spark, small):
    folder, files = _write_files(spark, small)
    lines = drop_lines_from_files(spark, folder)
    got = {(r["file_name"], r["line_no"]): bytes(r["line"]) for r in lines.collect()}
    want = {(n, no): b for n, ls in files.items() for no, b in ls if n.endswith(".csv")}
    assert got == want
    cols = ["source_file", "line_no", "id_infraccion", "calle1", "longitud"]
    assert _rows(DropLoad(lines).rows(), cols) == \
           _rows(DropLoad(read_table(spark, small, "drop_lines")).rows(), cols)


def test_lines_of_a_large_file_are_numbered_by_many_tasks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made up for the test: lines of all lengths, some empty, bytes that aren't UTF-8, and no final newline.
    contents = {"a b+c.csv": b"\n".join(b"%d\xf1\r" % i * (i % 40) for i in range(5000)), "empty.csv": b"", "one.csv": b"\n", "x.csv": b"q\n\n"}
    for name, content in contents.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        lines = drop_lines_from_files(spark, folder)
        found = {(r["file_name"], r["line_no"]): bytes(r["line"]) for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = {(name, i): line for name, content in contents.items() if content
                for i, line in enumerate((content[:-1] if content.endswith(b"\n") else content).split(b"\n"), 1)}
    assert found == expected and lines.count() == len(expected)


def test_file_stream_loads_each_file_once(spark, small):
    folder, _ = _write_files(spark, small)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        drop_stream.run_drop_ingest(drop_lines_stream(spark, folder, max_files_per_batch=3), base, f"{base}/ckpt")
    cols = ["source_file", "line_no", "id_infraccion"]
    assert _rows(drop_stream.loaded_tickets(spark, base), cols) == \
           _rows(DropLoad(read_table(spark, small, "drop_lines")).rows(), cols)
