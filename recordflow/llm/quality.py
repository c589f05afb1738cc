"""Quality of documents by co-training two views.

One classifier sees only the text, the other only what surrounds it: source, language, length
and layout.  In each round both label the unlabelled texts they are surest of, and each
learns from the other's labels.  Every unlabelled text is scored in each round; only those that
are labelled, a fixed number, reach the driver.  The calibrated scores are added up at the end.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.logistic import calibrate, fit_logistic, score_rows, sigmoid
from recordflow.llm.subwords import add_columns, bounded_sample, hashed_grams, raw_bytes
from recordflow.runtime import materialise

GRAM, TEXT_BITS, PAGE_BITS = 3, 16, 12
#: Most rows with given labels to learn from.
LABELLED_ROWS = 3000
ROUNDS = 3
#: Different texts that each view labels for the other in a round.
SHARED = 300


def text_features(text: str) -> np.ndarray:
    return np.unique(hashed_grams(raw_bytes(text), GRAM, TEXT_BITS)).astype(np.int32)


def page_features(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Buckets of source, language, and coarse measures of length and layout."""
    size = max(1, len(text))
    lines = text.count("\n") + 1
    measures = {"length": size.bit_length(), "lines": lines.bit_length(), "line length": (size // lines).bit_length(),
                "blanks": 20 * text.count(" ") // size}
    named = [f"source {source}", f"lang {lang}", *(f"{k} {v}" for k, v in measures.items())]
    return np.unique([zlib.crc32(n.encode("utf-8", "replace")) >> (32 - PAGE_BITS) for n in named]).astype(np.int32)


@dataclass
class QualityModel:
    """Weights, intercept, slope and shift of each view, and the log odds that both count."""

    views: tuple[tuple[np.ndarray, float, float, float], tuple[np.ndarray, float, float, float]]
    prior: float

    def score(self, text: str, source: str | None, lang: str | None) -> float:
        odds = [slope * (weights[features].sum() + bias) + shift
                for (weights, bias, slope, shift), features in zip(self.views, (text_features(text), page_features(text, source, lang)))]
        return float(sigmoid(sum(odds) - self.prior))


Features = tuple[np.ndarray, np.ndarray]


def _both_features(text: str | None, source: str | None, lang: str | None) -> Features:
    return text_features(text or ""), page_features(text or "", source, lang)


def _row_key(row: tuple) -> int:
    return xxhash.xxh3_64_intdigest(repr(row).encode("utf-8", "replace")) >> 1


def _surest(free: DataFrame, labelled: DataFrame | None, fitted: list[tuple[np.ndarray, float]], counts: dict[str, int],
            used: list[set[int]]) -> list[list[tuple[int, Features, int]]]:
    """For each view, the unlabelled texts it is surest of: key, features and label.

    All texts are scored where they are, and only their scores are compared with each other and
    with the ids of ``labelled``.  The few chosen texts are then looked up.  A text that occurs
    often counts once; of texts that score alike, bad ones are taken from the front, good ones from the end.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns[:3])))
            features = [_both_features(*row) for row in rows]
            scores = [pa.array(np.asarray(score_rows([f[view] for f in features], *fit), float)) for view, fit in enumerate(fitted)]
            yield pa.RecordBatch.from_arrays([batch.column(3), batch.column(4), pa.array(map(_row_key, rows), pa.int64()), *scores], ["id", "at", "key", "s0", "s1"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {key: row for row in zip(*(c.to_pylist() for c in batch.columns[:3])) if (key := _row_key(row)) in wanted}
            found = [_both_features(*row) for row in rows.values()]
            text, page = (pa.array([f[view].tobytes() for f in found], pa.binary()) for view in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int64()), text, page], ["key", "text", "page"])

    scored = free.withColumn("at", F.monotonically_increasing_id()).mapInArrow(score, "id string, at bigint, key bigint, s0 double, s1 double")
    if labelled is not None:
        scored = scored.join(labelled, "id", "left_anti")
    scored = materialise(scored)
    best = []
    for view, (label, name) in itertools.product((0, 1), enumerate(("bad", "good"))):
        sure, at = (F.col(f"s{view}"), F.desc("at")) if label else (-F.col(f"s{view}"), F.asc("at"))
        fresh = scored.where((sure > 0) & ~F.col("key").isin(list(used[view])))
        once = fresh.groupBy("key").agg(F.min("at").alias("at"), F.min_by("id", "at").alias("id"), F.max(sure).alias("sure"))
        best.append(once.orderBy(F.desc("sure"), at).limit(counts[name]).select(F.lit(view).alias("view"), F.lit(label).alias("label"), "sure", "key", "id"))
    chosen = sorted(functools.reduce(DataFrame.union, best).collect(), key=lambda r: (r["view"], r["label"], -r["sure"], r["key"]))
    wanted = {r["key"] for r in chosen}
    ids = free.sparkSession.createDataFrame([(i,) for i in {r["id"] for r in chosen}], "wanted string")
    texts = free.join(F.broadcast(ids), F.col("id").eqNullSafe(F.col("wanted")), "left_semi").mapInArrow(look_up, "key bigint, text binary, page binary")
    features = {r["key"]: (np.frombuffer(r["text"], np.int32), np.frombuffer(r["page"], np.int32)) for r in texts.dropDuplicates(["key"]).collect()}
    return [[(r["key"], features[r["key"]], r["label"]) for r in chosen if r["view"] == view] for view in (0, 1)]


def fit_quality(rows: DataFrame, good_share: float | None = None, labelled: DataFrame | None = None) -> QualityModel:
    """Fit on rows ``text``, ``source``, ``lang``, ``quality`` (0, 1, or null where unlabelled).

    The labelled rows are a bounded sample that the driver can hold as features; the unlabelled
    ones may be any number.  A fifth of the labelled ones calibrates the views.  Without both
    classes all texts score alike.  ``good_share`` is the share of good texts outside the sample,
    to which scores are calibrated; it defaults to the sample's own.  Where ``labelled`` lists the
    ``doc_id`` of rows that have a label, unlabelled ``rows`` of these ids are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [_both_features(*row) for row in zip(*(batch.column(i).to_pylist() for i in range(3)))]
            text, page = ([m[view].tobytes() for m in made] for view in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(text, pa.binary()), pa.array(page, pa.binary()), batch.column(3)], ["text", "page", "quality"])

    row_id = F.lit(None) if labelled is None else F.col("doc_id")
    rows = rows.select("text", "source", "lang", F.col("quality").cast("int").alias("quality"), row_id.cast("string").alias("id"))
    if labelled is not None:
        labelled = labelled.select(F.col("doc_id").cast("string").alias("id"))
    free = rows.where("quality is null").select("text", "source", "lang", "id")
    known = rows.where("quality is not null").drop("id").mapInArrow(run, "text binary, page binary, quality int").collect()
    known = sorted(known, key=lambda r: (zlib.crc32(r["text"]), r["text"], r["page"]))
    y = np.array([r["quality"] for r in known], float)
    mix = y.mean() if len(y) else 0.5
    rate = mix if good_share is None else good_share
    check = np.arange(len(known)) % 5 == 4
    read = lambda view, part: [np.frombuffer(r[view], np.int32) for r, c in zip(known, check) if c == part]
    counts = {"good": min(SHARED - 1, max(1, round(SHARED * rate)))}
    counts["bad"] = SHARED - counts["good"]
    given: list[dict[int, tuple[np.ndarray, int]]] = [{}, {}]  # features and labels that each view got from the other
    for turn in range(ROUNDS + 1):
        fitted = []
        for view, (name, size) in enumerate((("text", 1 << TEXT_BITS), ("page", 1 << PAGE_BITS))):
            extra = list(given[view].values())
            labels = np.r_[y[~check], np.array([label for _, label in extra], float)]
            fitted.append(fit_logistic(read(name, False) + [f for f, _ in extra], labels, size, l1=5e-4, keep=4096, steps=100))
        if turn == ROUNDS or len(set(y[~check].tolist())) < 2:
            break
        for view, found in enumerate(_surest(free, labelled, fitted, counts, [set(given[1]), set(given[0])])):
            given[1 - view] |= {key: (features[1 - view], label) for key, features, label in found}
    importance = np.where(y[check] > 0, rate / mix, (1 - rate) / (1 - mix)) if 0 < mix < 1 else None
    out = tuple((w, b, *calibrate(score_rows(read(name, True), w, b), y[check], importance)) for (w, b), name in zip(fitted, ("text", "page")))
    rate = np.clip(rate, 0.01, 0.99)
    return QualityModel(out, float(np.log(rate / (1 - rate))))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) from the whole text and its metadata.

    Null texts count as empty; null sources and languages are values of their own.  An
    existing column of that name is replaced.
    """
    scores = lambda *columns: [pa.array([model.score(t or "", s, l) for t, s, l in zip(*columns)], pa.float64())]
    return add_columns(docs, ("text", "source", "lang"), "quality_score double", scores)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``good`` from one half on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    good_share = labels.agg(F.avg("quality")).first()[0]
    chosen = bounded_sample(labels, "quality", "doc_id", LABELLED_ROWS)
    free = docs.withColumn("quality", F.lit(None).cast("int"))
    model = fit_quality(docs.join(F.broadcast(chosen), "doc_id").unionByName(free), good_share, labels)
    scored = score_quality(docs, model)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("good"))
