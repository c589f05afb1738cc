"""Normal forms, rules and date parsing on small hand-made values."""

from __future__ import annotations

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions.dates import parse_ticket_date, ticket_date_format, spanish_month
from recordflow.functions.rules import borough_of, group_of
from recordflow.functions.text import ascii_fold, fold_phrase, normalize_noisy_text, normalize_text

CASES = [
    # raw, plain, noisy, folded, borough
    ("Gustavo A. Madero", "GUSTAVO A MADERO", "GUSTAVO A MADERO", "GUSTAVO A. MADERO", "GUSTAVO A MADERO"),
    ("Peñón (sur)", "PEÑON (SUR)", "PEÑON SUR", "PENON (SUR)", None),
    ("Tláhuac", "TLAHUAC", "TLAHUAC", "TLAHUAC", "TLAHUAC"),
    ("Roma, Juárez", "ROMA JUAREZ", "ROMA JUAREZ", "ROMA, JUAREZ", "BENITO JUAREZ"),
    (None, None, None, None, None),
]


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normal_forms_and_borough_rules(spark):
    raws = [c[0] for c in CASES]
    assert _one(spark, raws, normalize_text) == [c[1] for c in CASES]
    assert _one(spark, raws, normalize_noisy_text) == [c[2] for c in CASES]
    assert _one(spark, raws, ascii_fold) == [c[3] for c in CASES]
    assert _one(spark, raws, borough_of) == [c[4] for c in CASES]


def test_mis_decoded_text_still_finds_its_borough(spark):
    # Made up for the test: UTF-8 text read as Latin-1.
    assert _one(spark, ["CuauhtÃ©moc"], normalize_noisy_text) == ["CUAUHTAMOC"]
    assert _one(spark, ["CuauhtÃ©moc"], borough_of) == ["CUAUHTEMOC"]


def test_category_families(spark):
    got = _one(spark, [None, "Inmovilización por adeudos", "Exceder el límite", "Vuelta prohibida"], group_of)
    assert got == ["OTROS", "INFRACCIONES DE TRANSITO", "EXCESO DE VELOCIDAD", "OTROS"]


def test_fold_phrase_trims_and_collapses(spark):
    assert _one(spark, ["  col.  Peñón   Sur "], fold_phrase) == ["COL PENON SUR"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="aáeéÍóúñÑüÜ .,!¡?¿©@#³$%&/()=ÃxyzAB ", max_size=12), min_size=1, max_size=8))
def test_normal_forms_are_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in (normalize_text, normalize_noisy_text, ascii_fold):
        once = df.select(fn(F.col("v")).alias("v"))
        twice = once.select(fn(F.col("v")).alias("v"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]
    lower = df.select(normalize_text(F.lower("v"))).collect()
    upper = df.select(normalize_text(F.upper("v"))).collect()
    assert lower == upper


def test_ticket_dates(spark):
    raws = ["14/02/2024", "1/2/2024", "31/02/2024", "x", "2024-03-05", "13/01/19", " 1/2/2024", None, "00/00/0000"]
    df = spark.createDataFrame([(v,) for v in raws], "v string")
    rows = df.select(parse_ticket_date("v"), ticket_date_format("v")).collect()
    assert [r[0] for r in rows] == [datetime.date(2024, 2, 14), datetime.date(2024, 2, 1), None, None,
                                    datetime.date(2024, 3, 5), None, None, None, None]
    assert [r[1] for r in rows] == ["d/M/yyyy", "d/M/yyyy", None, None, "yyyy-MM-dd", None, None, None, None]


def test_spanish_month(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, m, 3, 10, 0),) for m in (1, 9, 12)], "t timestamp_ntz")
    assert [r[0] for r in df.select(spanish_month("t")).collect()] == ["ENERO", "SEPTIEMBRE", "DICIEMBRE"]
