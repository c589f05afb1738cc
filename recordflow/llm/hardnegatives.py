"""Hard negatives by exact threshold joins over an inverted index.

For contrastive training an anchor needs rows of its own label that are near it (positives) and
rows of other labels that are almost as near (negatives).  Both searches ask for all rows whose
inner product with an anchor reaches a threshold.  The threshold starts high and falls until
enough rows are found, so most pairs are never scored in full:

* Rows lie in blocks, each with an inverted index.  The index leaves out the last dimensions of
  a row, those whose norm is too small to reach the lowest threshold by themselves.
* Scores build up a group of dimensions at a time.  A pair is dropped once even the norms of its
  remaining dimensions can't lift it to the threshold.
* What remains is scored in whole numbers, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from recordflow.runtime import materialise, released_tables, reliable_checkpoint

POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of its positive's.
LOW_PERCENT, HIGH_PERCENT = 50, 95
SCALE = 256
#: Thresholds tried one after the other: for positives as shares of the anchor's norm times the
#: median norm, for negatives as percentages of the positive's score.
POSITIVE_SHARES = (0.7, 0.4, 0.2, 0.0)
NEGATIVE_PERCENTS = (85, 70)
#: Rows and anchors of one unit of work, anchors scored at once, and dimensions added at once.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 8192
ANCHORS_AT_ONCE, DIMENSIONS_AT_ONCE = 128, 16
#: Longest vector, after scaling, whose inner products always fit a long.
LONGEST = 2.0 ** 31


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as packed whole numbers, with their norms."""
    for batch in batches:
        vectors = batch.column(2)
        offsets = vectors.offsets.to_numpy().astype(np.int64)
        values = np.floor(vectors.values.to_numpy()[offsets[0]:offsets[-1]] * SCALE)
        offsets = offsets - offsets[0]
        norms = np.sqrt(np.bincount(np.repeat(np.arange(len(vectors)), np.diff(offsets)), values ** 2, len(vectors)))
        whole = np.clip(values, -LONGEST, LONGEST - 1).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(whole)])
        made = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed, pa.array(norms)], ["vec_id", "label", "vector", "norm"])
        yield made.filter(pa.array(norms < LONGEST))


def _matrix(packed: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Packed vectors as rows; the shorter ones end in zeros."""
    rows = [np.frombuffer(v, np.int32) for v in packed.to_pylist()]
    out = np.zeros((len(rows), max([width, *map(len, rows)])), np.int64)
    for at, row in enumerate(rows):
        out[at, :len(row)] = row
    return out


def _tails(x: np.ndarray) -> np.ndarray:
    """Norm of each vector from each dimension on; the last column is zero."""
    return np.sqrt(np.c_[np.cumsum(x[:, ::-1].astype(float) ** 2, axis=1)[:, ::-1], np.zeros(len(x))])


class _Index:
    """Inverted index of a block: for each group of dimensions, the rows that need it to be found.

    ``least`` is the lowest threshold of any anchor, divided by the anchor's norm.
    """

    def __init__(self, rows: np.ndarray, least: float) -> None:
        self.order = np.argsort(-(rows.astype(float) ** 2).sum(0), kind="stable")
        tails = _tails(rows[:, self.order])
        # A row is indexed up to the group in which its remaining norm falls below ``least``.
        needed = (tails[:, :-1] >= least * (1 - 1e-9)).sum(1)
        self.width = rows.shape[1]
        ends = np.minimum(-(-needed // DIMENSIONS_AT_ONCE) * DIMENSIONS_AT_ONCE, self.width)
        self.rows = np.argsort(-ends, kind="stable")
        self.exact, self.ends = rows[self.rows], ends[self.rows]
        self.values, self.tails = self.exact[:, self.order].astype(float), tails[self.rows]

    def reaching(self, anchors: np.ndarray, lows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs that score at least the anchor's ``low``."""
        q = anchors[:, self.order].astype(float)
        tails = _tails(q)
        slack = 1e-9 * tails[:, :1] * self.tails[:, 0].max(initial=0) + 1e-6
        wanted = lows[:, None] - slack
        alive = np.arange(len(self.rows))  # rows that some anchor may still reach, longest index first
        sums = np.zeros((len(q), len(alive)))
        for at in range(0, self.width, DIMENSIONS_AT_ONCE):
            stop = min(at + DIMENSIONS_AT_ONCE, self.width)
            listed = int(np.searchsorted(-self.ends[alive], -at, side="left"))  # rows indexed beyond ``at``
            sums[:, :listed] += q[:, at:stop] @ self.values[alive[:listed], at:stop].T
            done = np.minimum(self.ends[alive], stop)
            reach = sums + tails[:, done] * self.tails[alive, done] >= wanted
            if stop == self.width or not listed:
                break
            kept = reach.any(0)
            alive, sums = alive[kept], sums[:, kept]
        else:
            reach = np.broadcast_to(wanted <= 0, sums.shape)  # vectors without dimensions
        anchor, row = np.nonzero(reach)
        row = alive[row]
        scores = np.empty(len(row), np.int64)
        for at in range(0, len(row), 1 << 16):
            part = slice(at, at + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", self.exact[row[part]], anchors[anchor[part]])
        enough = scores >= lows[anchor]
        return anchor[enough], self.rows[row[enough]], scores[enough]


def _nearest_in_block(rows: pa.Table, asked: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The first ``k`` rows of a block within each window that is asked for."""
    out: list[tuple[np.ndarray, ...]] = []
    if len(rows) and len(asked):
        column = lambda table, name: table[name].to_numpy()
        names, first, window_anchor = np.unique(column(asked, "anchor_id"), return_index=True, return_inverse=True)
        anchors = _matrix(asked["vector"].take(pa.array(first)))
        x = _matrix(rows["vector"], anchors.shape[1])
        anchors = np.pad(anchors, ((0, 0), (0, x.shape[1] - anchors.shape[1])))
        ids, labels, own_labels = column(rows, "vec_id"), column(rows, "label"), column(asked, "label")[first]
        windows, low, high = (column(asked, n) for n in ("positive_id", "low", "high"))
        lows = np.full(len(names), np.iinfo(np.int64).max)
        np.minimum.at(lows, window_anchor, low)
        norms = np.sqrt((anchors.astype(float) ** 2).sum(1))
        index = _Index(x, float((lows / np.maximum(norms, 1e-300)).min()))
        by_anchor = np.argsort(window_anchor, kind="stable")
        edges = np.searchsorted(window_anchor[by_anchor], np.arange(len(names) + 1))
        for at in range(0, len(names), ANCHORS_AT_ONCE):
            anchor, row, score = index.reaching(anchors[at:at + ANCHORS_AT_ONCE], lows[at:at + ANCHORS_AT_ONCE])
            usable = ((labels[row] == own_labels[at + anchor]) == same_label) & (ids[row] != names[at + anchor])
            anchor, row, score = anchor[usable], row[usable], score[usable]
            best = np.lexsort((ids[row], -score, anchor))
            anchor, row, score = anchor[best], row[best], score[best]
            for a in np.unique(anchor):
                start, stop = np.searchsorted(anchor, [a, a + 1])
                for w in by_anchor[edges[at + a]:edges[at + a + 1]]:
                    inside = np.flatnonzero((score[start:stop] >= low[w]) & (score[start:stop] <= high[w]))[:k] + start
                    out.append((np.full(len(inside), names[at + a]), np.full(len(inside), windows[w]), ids[row[inside]], score[inside]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "vec_id", "score"])


def _nearest(rows: DataFrame, total: int, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows in each window of ``asked`` by score, then id; ``rank`` counts them.

    ``asked`` has ``anchor_id``, ``label``, ``vector``, ``positive_id``, ``low`` and ``high``.  Every block of
    rows meets every block of anchors once.
    """
    row_blocks = max(1, math.ceil(total / BLOCK_ROWS))
    anchor_blocks = max(1, math.ceil(asked.count() / BLOCK_ANCHORS))
    one_of = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    each_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = rows.withColumn("row_block", one_of("vec_id", row_blocks)).withColumn("anchor_block", each_of(anchor_blocks))
    asked = asked.withColumn("anchor_block", one_of("anchor_id", anchor_blocks)).withColumn("row_block", each_of(row_blocks))
    unit = ["row_block", "anchor_block"]
    found = placed.groupBy(*unit).cogroup(asked.groupBy(*unit)).applyInArrow(
        lambda left, right: _nearest_in_block(left, right, k, same_label), "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _until_filled(rows: DataFrame, total: int, windows: DataFrame, lows: list[Column], k: int, same_label: bool) -> DataFrame:
    """Results of :func:`_nearest` where each window's threshold falls until it holds ``k`` rows or the last is reached."""
    found, windows = [], materialise(windows)
    for at, low in enumerate(lows):
        near = materialise(_nearest(rows, total, windows.withColumn("low", low), k, same_label))
        if at < len(lows) - 1:
            filled = near.where(F.col("rank") == k).select("anchor_id", "positive_id")
            near = near.join(filled, ["anchor_id", "positive_id"], "left_semi")
            windows = materialise(windows.join(filled, ["anchor_id", "positive_id"], "left_anti"))
        found.append(near)
        if windows.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole number ``label``; anchors are the rows for which
    ``is_anchor`` holds.  Components count as 1/256ths, rounded down.  Positives are the
    anchor's nearest rows of its label; for each, the nearest rows of other labels follow that
    score 50 to 95 percent as high.  Ties go to the smaller id.  So a positive that scores below
    zero has no negatives.

    Rows with a null id, label, vector or component or a non-finite component take no part, nor
    do vectors longer than 2^23.  A shorter vector counts as if it ended in zeros.  Of rows that
    repeat an id, the one with the smallest label, then the smallest vector, counts.  Other
    columns do not pass through.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    packed = (chosen.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>"))
              .mapInArrow(_scaled, "vec_id bigint, label bigint, vector binary, norm double"))
    with released_tables(vectors.sparkSession):
        rows = materialise(packed.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "norm")).alias("row")).select("vec_id", "row.*"))
        total, typical = rows.agg(F.count("*"), F.percentile_approx("norm", 0.5)).first()
        rows, anchors = rows.drop("norm"), rows.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
        top = F.lit((1 << 63) - 1)
        asked = anchors.withColumn("positive_id", F.col("anchor_id")).withColumn("high", top)
        shares = [F.floor(F.col("norm") * (share * (typical or 0.0))).cast("bigint") for share in POSITIVE_SHARES]
        near = materialise(_until_filled(rows, total, asked, shares, positives, True)
                           .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
        part = lambda percent: F.col("positive_score") * percent
        windows = anchors.drop("norm").join(near, "anchor_id").withColumn("high", F.floor(part(HIGH_PERCENT) / 100).cast("bigint"))
        lows = [F.ceil(part(percent) / 100).cast("bigint") for percent in (*NEGATIVE_PERCENTS, LOW_PERCENT)]
        found = _until_filled(rows, total, windows, lows, negatives, False)
        return reliable_checkpoint(found.join(near, ["anchor_id", "positive_id"])
                                   .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; every seventh vector counts under the next label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)
