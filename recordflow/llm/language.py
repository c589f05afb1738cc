"""Language of whole texts by averaged subword embeddings.

Every three- and four-byte sequence of a text has a learned vector; their mean goes through
a linear softmax.  Both are trained by stochastic gradient descent in numpy.  Averaging and
the linear layer commute, so after training each sequence keeps just one number per language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.subwords import add_columns, bounded_sample, hashed_grams, id_remainder, letters

GRAMS, BITS, DIMENSIONS = (3, 4), 16, 16
#: Most labelled rows the model is trained on, in equal parts per language.
TRAINING_ROWS = 4000
EPOCHS, RATE = 6, 2.0
#: Share of rightly labelled calibration texts that the rejection threshold may cost.
REJECTED_SHARE = 0.001
UNKNOWN = "und"


def subwords(text: str) -> np.ndarray:
    data = letters(text)
    return np.concatenate([hashed_grams(data, n, BITS) for n in GRAMS])


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray  # log-odds contribution of each bucket to each language
    bias: np.ndarray
    least: float = 0.0  # texts below this score are rejected

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its probability, and whether the text is rejected.

        A text without a letter, or a model without languages, gives ``und``, 0 and a rejection.
        """
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        scores = self.table[subwords(text)].mean(0, dtype=np.float64) + self.bias
        odds = np.exp(scores - scores.max())
        best = int(odds.argmax())
        score = float(odds[best] / odds.sum())
        return self.languages[best], score, score < self.least


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on rows ``text``, ``lang``, a bounded sample that the driver can hold as features.

    A fifth of the rows sets the temperature of the softmax and the rejection threshold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(subwords(t), return_counts=True) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([a.astype(np.int32).tobytes() for a, _ in found], pa.binary()),
                                              pa.array([b.astype(np.float32).tobytes() for _, b in found], pa.binary())], ["lang", "grams", "counts"])

    rows = labelled.select("text", "lang").mapInArrow(run, "lang string, grams binary, counts binary").collect()
    rows = sorted((r for r in rows if r["grams"]), key=lambda r: (zlib.crc32(r["grams"]), r["lang"]))
    names = sorted({r["lang"] for r in rows})
    if not names:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    y = np.array([names.index(r["lang"]) for r in rows])
    x = [(np.frombuffer(r["grams"], np.int32), (c := np.frombuffer(r["counts"], np.float32)) / c.sum()) for r in rows]
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    train = [i for i in range(len(rows)) if i % 5 != 4] or [0]
    steps, done = EPOCHS * len(train), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(train).tolist():
            grams, share = x[i]
            mean = share @ vectors[grams]
            scores = mean @ layer + bias
            slope = np.exp(scores - scores.max())
            slope /= slope.sum()
            slope[y[i]] -= 1
            rate = np.float32(RATE * (1 - done / steps))
            # Each vector has a small share in the mean; its step is scaled up by their number.
            vectors[grams] -= (rate * np.minimum(share * len(share), 5.0))[:, None] * (layer @ slope)
            layer -= 0.1 * rate * np.outer(mean, slope)
            bias -= 0.01 * rate * slope
            done += 1
    table = vectors @ layer
    check = [i for i in range(len(rows)) if i % 5 == 4] or train
    scores = np.stack([x[i][1] @ table[x[i][0]] + bias for i in check]).astype(np.float64)

    def chances(heat: float) -> np.ndarray:
        odds = np.exp(heat * (scores - scores.max(1, keepdims=True)))
        return odds / odds.sum(1, keepdims=True)

    target = y[check]
    heat = min((1 / 64, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1, 2, 4), key=lambda h: -np.log(chances(h)[np.arange(len(check)), target] + 1e-9).mean())
    best = chances(heat)
    right = best.max(1)[best.argmax(1) == target]
    least = min(0.5, float(np.quantile(right, REJECTED_SHARE))) if len(right) else 0.0
    return LanguageModel(names, (heat * table).astype(np.float32), heat * bias.astype(np.float64), least)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``, from the whole text alone.

    A null text counts as empty.  Existing columns of these names are replaced.
    """
    def found(texts: list[str | None]) -> list[pa.Array]:
        columns = list(zip(*[model.predict(t or "") for t in texts])) or [[], [], []]
        return [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))]

    return add_columns(docs, ("text",), "lang_pred string, score double, rejected boolean", found)


def held_out() -> F.Column:
    """Documents whose language is never learned from."""
    return id_remainder(F.col("doc_id"), 4) == 2


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit on a bounded sample of the documents that name a language and are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chosen = bounded_sample(docs.select("doc_id", "lang").where(~held_out()), "lang", "doc_id", TRAINING_ROWS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return fit_languages(texts.join(F.broadcast(chosen), "doc_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether its own was held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return identify_languages(docs, language_model(spark, data_dir)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
