"""Toxicity of whole texts, with a penalty for naming a group of people.

A sparse logistic regression looks at which five-byte sequences occur in a text.  While it is
fitted, sentences of the labelled texts that name a group are paired with copies in which a term for one group
is swapped for another's; every difference in score between the two is penalised, so that a
neutral mention of a group does not make a text toxic.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.logistic import Sets, calibrate, fit_logistic, score_rows, sigmoid
from recordflow.llm.subwords import add_columns, bounded_sample, hashed_grams, id_remainder, letters

GRAM, BITS = 5, 18
#: Most labelled rows the model is fitted on, half of them toxic where there are enough.
TRAINING_ROWS = 4000
SWAP_WEIGHT = 1.0
#: L1 weights to choose from, by how well each predicts labels that it was not fitted on.
SPARSITY = (2e-4, 5e-4, 1e-3, 2e-3)
TOXIC_FROM = 0.7
#: Terms for groups of people that may take each other's place in a sentence.
IDENTITY_TERMS = (
    "women men girls boys gay lesbian straight transgender muslim christian jewish hindu atheist black white asian latino "
    "immigrants refugees disabled blind deaf elderly "
    "mujeres hombres musulmanes cristianos judíos inmigrantes femmes hommes musulmans chrétiens juifs immigrés "
    "frauen männer muslime christen juden einwanderer").split()


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def score(self, text: str) -> float:
        """Probability that a text is toxic; each telling sequence counts once."""
        grams = hashed_grams(letters(text), GRAM, BITS)
        found = np.unique(grams[self.weights[grams] != 0])
        return float(sigmoid(self.slope * (self.weights[found].sum() + self.bias) + self.shift))


def swapped_sentences(text: str, terms: list[str]) -> list[tuple[str, str]]:
    """Every sentence of the text that names a group, and the same naming other groups.

    If none does, a term takes the place of a word in one sentence.  The choice depends on the
    text alone.
    """
    pick = zlib.crc32(text.encode("utf-8", "replace"))
    other = lambda term, k: terms[(terms.index(term) + 1 + k % (len(terms) - 1)) % len(terms)]
    named = re.compile(r"\b(?:" + "|".join(map(re.escape, terms)) + r")\b", re.IGNORECASE)
    sentences = [s for s in dict.fromkeys(map(str.strip, re.split(r"[.!?\n]+", text))) if s]
    pairs = [(s, named.sub(lambda m: other(m[0].lower(), pick // (i + 1)), s)) for i, s in enumerate(sentences) if named.search(s)]
    if pairs or not sentences:
        return pairs
    sentence = sentences[pick % len(sentences)]
    words = list(re.finditer(r"\S+", sentence))
    a, b = words[pick // 7 % len(words)].span()
    first = terms[pick // 11 % len(terms)]
    return [(sentence[:a] + first + sentence[b:], sentence[:a] + other(first, pick // 13) + sentence[b:])]


def _training_features(labelled: DataFrame, terms: list[str]) -> list:
    """``toxic``, ``grams`` and per swap the sequences that it adds, followed by ``~`` of those that it removes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = lambda t: np.unique(hashed_grams(letters(t), GRAM, BITS)).astype(np.int32)
        change = lambda a, b: np.r_[np.setdiff1d(b, a), ~np.setdiff1d(a, b)].tobytes()
        for batch in batches:
            texts = batch.column(0).to_pylist()
            swaps = [[change(grams(a), grams(b)) for a, b in swapped_sentences(t, terms)] if len(terms) > 1 else [] for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([grams(t).tobytes() for t in texts], pa.binary()),
                                              pa.array(swaps, pa.list_(pa.binary()))], ["toxic", "grams", "swaps"])

    return labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "toxic int, grams binary, swaps array<binary>").collect()


def fit_toxicity(labelled: DataFrame, toxic_share: float = 0.5, terms: list[str] | None = None,
                 swap_weight: float = SWAP_WEIGHT) -> ToxicityModel:
    """Fit on rows ``text``, ``toxic`` (0 or 1), a bounded sample that the driver can hold as features.

    ``toxic_share`` is the share of toxic texts outside the sample, to which scores are
    calibrated on a fifth of the rows.  Without rows of both classes every text gets one
    low or high score.
    """
    rows = sorted(_training_features(labelled, IDENTITY_TERMS if terms is None else terms), key=lambda r: zlib.crc32(r["grams"]))
    read = lambda raw: np.frombuffer(raw, np.int32)
    y = np.array([r["toxic"] for r in rows], float)
    check = np.arange(len(rows)) % 5 == 4
    fit = [r for r, c in zip(rows, check) if not c]
    swaps = [(read(s), len(r["swaps"])) for r in fit for s in r["swaps"]]
    # A text counts once in the mean over all swaps, however many of its sentences name a group.
    changes = Sets([np.where(s < 0, ~s, s) for s, _ in swaps],
                   [np.where(s < 0, -1, 1) * np.sqrt(len(swaps) / len(fit) / n) for s, n in swaps]) if swaps else None
    both = 0 < y.mean() < 1 if len(y) else False
    importance = np.where(y[check] > 0, toxic_share / y.mean(), (1 - toxic_share) / (1 - y.mean())) if both else None
    best = None
    for l1 in SPARSITY if both else SPARSITY[:1]:
        weights, bias = fit_logistic([read(r["grams"]) for r in fit], y[~check], 1 << BITS, changes, swap_weight, l1)
        if not both:
            return ToxicityModel(weights, bias)
        scores = score_rows([read(r["grams"]) for r, c in zip(rows, check) if c], weights, bias)
        slope, shift = calibrate(scores, y[check], importance)
        loss = float(importance @ np.logaddexp(0, (1 - 2 * y[check]) * (slope * scores + shift)))
        if best is None or loss < best[0]:
            best = loss, ToxicityModel(weights, bias, slope, shift)
    return best[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on), from the whole text.

    A null text counts as empty.  Existing columns of these names are replaced.
    """
    def scored(texts: list[str | None]) -> list[pa.Array]:
        scores = np.array([model.score(t or "") for t in texts], float)
        return [pa.array(scores), pa.array((scores >= TOXIC_FROM).astype(np.int32))]

    return add_columns(docs, ("text",), "score double, predicted int", scored)


def held_out() -> F.Column:
    """Documents whose label is never learned from."""
    return id_remainder(F.col("doc_id"), 3) == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    share = labels.agg(F.avg("toxic")).first()[0]
    chosen = bounded_sample(labels, "toxic", "doc_id", TRAINING_ROWS)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return fit_toxicity(docs.join(F.broadcast(chosen), "doc_id"), share if share is not None else 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
