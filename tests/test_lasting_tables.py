"""Tables and models that last between runs, and streams that survive crashes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recordflow.config import DROP_HEADER, DROP_KEYWORD
from recordflow.functions.text import ascii_fold
from recordflow.operators.places import nearest_points
from recordflow.plans import drops, learning
from recordflow.runtime import read_table
from recordflow.sources import tickettable
from recordflow.sources.tickettable import TicketTable
from recordflow.streaming import drops as drop_stream
from recordflow.streaming import monthly


def test_months_add_up_and_repeats_add_nothing(spark, small):
    rows = sorted(drops.accumulate_ticket_table(spark, small).collect())
    size = read_table(spark, small, "violations").count()
    for row in rows:
        size += row["n_rows"]
        assert row["n_table_rows"] == size


def test_repeated_load_adds_nothing_and_reports_lie_beside_the_table(spark, small):
    first = drops.ingest_ticket_drops(spark, small).count()
    table = drops.ticket_table(spark, small)
    assert drops.ingest_ticket_drops(spark, small).count() == first == table.read().count()
    files = read_table(spark, small, "drop_lines").select("file_name").distinct().count()
    assert table.read("manifest").count() == files


def test_deliveries_of_files_with_even_line_counts_add_up(spark):
    table = TicketTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    names = [f"{DROP_KEYWORD}_{k}.csv" for k in "ab"]
    for name in names:
        # Made-up tickets: a header and one line each.
        lines = [",".join(DROP_HEADER), ",".join([name, *["x"] * (len(DROP_HEADER) - 1)])]
        rows = [(name, i, bytearray(line.encode()), dt.datetime(2024, 1, 1)) for i, line in enumerate(lines, 1)]
        table.append(spark.createDataFrame(rows, drop_stream.DROP_LINE_SCHEMA))
    assert sorted(r["id_infraccion"] for r in table.read().collect()) == names
    assert sorted(r["file_name"] for r in table.read("manifest").collect()) == names


def _delivery(spark, *names):
    """Made-up drops: a header, one ticket and one line that lacks fields; names without the keyword are skipped."""
    lines = [",".join(DROP_HEADER), ",".join(["t", *["x"] * (len(DROP_HEADER) - 1)]), "x,y"]
    rows = [(name, i, bytearray((line if "bad" not in name else "a,b").encode()), dt.datetime(2024, 1, 1)) for name in names for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, drop_stream.DROP_LINE_SCHEMA)


def _state(table):
    return {part: sorted(map(str, table.read(part).collect())) for part in ("tickets", "malformed", "rejected", "manifest")}


def _files_below(root):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)


@pytest.mark.parametrize("step", ["all_lines", "manifest", "_finish"])
def test_load_that_fails_at_any_write_changes_nothing(spark, monkeypatch, step):
    table = TicketTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    names = [f"{DROP_KEYWORD}_{k}.csv" for k in ("a", "bad", "c")]
    table.append(_delivery(spark, *names[:2], "notes.txt"))
    before = _state(table)
    assert [len(before[p]) for p in ("tickets", "malformed", "rejected", "manifest")] == [1, 1, 1, 3]

    def fail(*args):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr({"all_lines": tickettable.DropLoad, "manifest": tickettable, "_finish": TicketTable}[step], step, fail)
        with pytest.raises(OSError):
            table.append(_delivery(spark, *names, "notes.txt"))
    assert _state(table) == before
    table.append(_delivery(spark, *names, "notes.txt"))
    after = _state(table)
    assert [len(after[p]) for p in ("tickets", "malformed", "rejected", "manifest")] == [2, 2, 1, 4]
    files = _files_below(table.root)
    assert table.append(_delivery(spark, *names, "notes.txt")) is None and _files_below(table.root) == files


def test_load_that_another_overtakes_starts_again(spark, monkeypatch):
    table = TicketTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    names = [f"{DROP_KEYWORD}_{k}.csv" for k in "ab"]
    finish, other = TicketTable._finish, []

    def overtaken(self, name, number):
        if not other:
            other.append(name)
            TicketTable(spark, table.root).append(_delivery(spark, names[0]))
        return finish(self, name, number)

    monkeypatch.setattr(TicketTable, "_finish", overtaken)
    table.append(_delivery(spark, *names))
    assert len(table.loads()) == 2 and table.read().count() == 2 and table.read("manifest").count() == 2
    with pytest.raises(ValueError):
        table.start_from(table.read().drop("_load"))


def test_training_fits_anew_and_scoring_does_not(spark, small):
    root = learning.job_dir(spark, small, "category_model")
    learning.category_model(spark, small)
    before = learning.latest_version(spark, root)
    learning.category_model(spark, small)
    assert learning.latest_version(spark, root) == before
    learning.train_category_end_to_end(spark, small)
    assert learning.latest_version(spark, root) > before


def test_model_reloaded_in_a_new_session_scores_alike(spark, small):
    assert learning.save_and_reload_model(spark, small).where("not same").isEmpty()



def test_ticket_with_a_later_unreadable_date_leaves_the_counts(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = read_table(spark, small, "violations").schema
    row = lambda date, day: tuple({"id_infraccion": "a1", "fecha_infraccion": date, "source_file": "f",
                                   "loaded_at": dt.datetime(2024, 1, day)}.get(c) for c in schema.names)
    monthly.merge_batch(spark.createDataFrame([row("03/01/2024", 1)], schema), out, 4, 0)
    assert monthly.monthly_counts(spark, out).agg(F.sum("n")).first()[0] == 1
    # Half-written output of a batch that crashed before its index changes nothing.
    spark.range(3).write.parquet(f"{out}/counts/_version=1/_bucket=0")
    assert monthly.monthly_counts(spark, out).agg(F.sum("n")).first()[0] == 1
    monthly.merge_batch(spark.createDataFrame([row("no date", 2)], schema), out, 4, 1)
    assert monthly.monthly_counts(spark, out).isEmpty()


def test_month_state_keeps_only_what_decides_the_counts(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = read_table(spark, small, "violations").schema
    row = lambda date, plate: tuple({"id_infraccion": "a1", "fecha_infraccion": date, "source_file": "f", "placa": plate,
                                     "loaded_at": dt.datetime(2024, 1, 9)}.get(c) for c in schema.names)
    monthly.merge_batch(spark.createDataFrame([row("05/01/2024", "A")], schema), out, 4, 0)
    monthly.merge_batch(spark.createDataFrame([row("03/02/2024", "B"), row("03/02/2024", None)], schema), out, 4, 1)  # smaller, so it counts
    assert [(r["month"], r["n"]) for r in monthly.monthly_counts(spark, out).collect()] == [(dt.date(2024, 2, 1), 1)]
    assert "placa" not in spark.read.parquet(f"{out}/state/_version=1").columns


def test_stream_outputs_without_rows_are_empty_tables(spark, small):
    for keep in ("x.txt", "infracciones_infracciones_transito.csv"):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        lines = spark.createDataFrame([(keep, 1, bytearray(b"a,b"), dt.datetime(2024, 1, 1))], drop_stream.DROP_LINE_SCHEMA)
        lines.write.parquet(f"{base}/landing")
        drop_stream.run_drop_ingest(drop_stream.drop_stream(spark, f"{base}/landing"), f"{base}/out", f"{base}/ckpt")
        assert drop_stream.loaded_tickets(spark, f"{base}/out").isEmpty()
        assert drop_stream.rejected_files(spark, f"{base}/out").count() == keep.endswith(".csv")


def test_points_off_the_map_and_across_the_180th_meridian(spark):
    places = spark.createDataFrame([(1, 19.4, -99.1), (2, 10.0, 179.999)], "ordinal bigint, latitud double, longitud double")
    asked = spark.createDataFrame([(1, 1943.26, -99.1), (2, 19.4, 991.3), (3, 10.0, -179.999)], "request_id int, latitud double, longitud double")
    found = {r["request_id"]: r for r in nearest_points(asked, places).collect()}
    assert set(found) == {1, 2, 3}
    assert found[3]["ordinal"] == 2 and found[3]["distance_km"] < 1


def test_fold_covers_stacked_and_separate_marks(spark):
    text = spark.createDataFrame([("Ẽ Ế Ñ ñ",)], "t string")
    assert text.select(ascii_fold("t")).first()[0] == "E E N N"
