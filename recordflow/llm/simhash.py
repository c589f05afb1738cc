"""Near duplicates by SimHash fingerprints.

Two documents link when their 64-bit fingerprints differ in few bits.  Each distinct
fingerprint gets a row of a pivot table: its Hamming distances to fixed reference
fingerprints.  By the triangle inequality two fingerprints whose distances to any one pivot
differ by more than the limit cannot link; only pairs that pass every pivot are compared bit
by bit.

Distances to pivots spread little in 64 dimensions, so the table alone would still pair all
with all.  Pairs are therefore only looked for among fingerprints that agree on some blocks
of bits: with ``limit + 2`` blocks, any two that differ in at most ``limit`` bits agree on at
least two blocks, so no link is lost.  A block pair shared by very many fingerprints is cut
into chunks, and each pair of chunks is one unit of work.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.components import connected_components
from recordflow.runtime import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
PIVOTS = np.random.default_rng(20).integers(0, 1 << 64, 12, np.uint64)
#: Fingerprints of one unit of work come from two chunks of about this many.
CHUNK = 2048
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the word shingles of a text, ASCII letters in lower case; 0 without words."""
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else iter([b" ".join(tokens)])
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
    ones, total = np.zeros(64, np.int64), 0
    while len(block := np.fromiter(itertools.islice(hashes, HASHES_AT_ONCE), np.uint64)):
        ones += np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, digests: bool = False) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every row; with ``digests`` also the text's SHA-256."""
    names = ["doc_id", "print"] + ["digest"] * digests
    text = F.coalesce("text", F.lit(""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made), *batch.columns[2:]], names)

    return (docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), *[F.sha2(text, 256).alias("digest")] * digests)
            .mapInArrow(run, "doc_id bigint, print bigint" + ", digest string" * digests))


def _linked(prints: np.ndarray, sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within runs of the given sizes that differ in at most ``limit`` bits.

    Pairs are made one distance in the run at a time, so that memory stays in proportion to the rows.
    """
    table = np.bitwise_count(prints[None, :] ^ PIVOTS[:, None]).astype(np.int8)
    ends = np.repeat(np.cumsum(sizes), sizes)
    left = np.arange(len(prints))
    for step in range(1, int(sizes.max(initial=1))):
        left = left[left + step < ends[left]]
        a = left
        for row in table:
            a = a[np.abs(row[a] - row[a + step]) <= limit]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= limit]
        if len(a):
            yield a, a + step


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest position that each of ``n`` positions is connected to."""
    low = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = low[a], low[b]
            differ = x != y
            if not differ.any():
                break
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := low[low], low):
                low = up
    return low


def fingerprint_links(prints: DataFrame, limit: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct fingerprints ``print`` exactly as all links would."""
    cuts = np.linspace(0, 64, limit + 3).round().astype(int).tolist()
    masks = [((1 << hi) - (1 << lo)) for lo, hi in itertools.pairwise(cuts)]
    keys = [int(np.uint64(a | b).view(np.int64)) for a, b in itertools.combinations(masks, 2)]
    banded = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(k)) for k in keys])).alias("band", "bits"))
    crowded = banded.groupBy("band", "bits").count().where(F.col("count") > chunk)
    parts = F.coalesce(F.ceil(F.col("count") / chunk), F.lit(1)).cast("int")
    units = (banded.join(crowded, ["band", "bits"], "left")
             .withColumn("own", F.pmod(F.xxhash64("print"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("print", F.xxhash64("band", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("unit")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in itertools.chain(batches, [None]):
            rows = np.empty((2, 0), np.int64) if batch is None else np.stack([batch.column(i).to_numpy() for i in (0, 1)])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            # The last unit of a batch may go on in the next.
            stop = rows.shape[1] if batch is None else int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            held, (unit, own) = rows[:, stop:], rows[:, :stop]
            starts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]]) if stop else np.empty(0, np.int64)
            sizes = np.diff(np.r_[starts, stop])
            shared = np.repeat(sizes > 1, sizes)
            own, sizes = own[shared], sizes[sizes > 1]
            if len(own):
                low = _forest(len(own), _linked(own.view(np.uint64), sizes, limit))
                moved = low != np.arange(len(own))
                yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[low[moved]])], ["a", "b"])

    return units.repartition("unit").sortWithinPartitions("unit").select("unit", "print").mapInArrow(run, "a bigint, b bigint")


def _rooted(distinct: DataFrame, prints: DataFrame, limit: int) -> DataFrame:
    """``distinct`` with ``root``, one fingerprint for each component of the distinct ``prints``."""
    roots = connected_components(fingerprint_links(prints, limit))
    return distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are connected through chains of fingerprints that differ in at most ``limit``
    bits; the component carries the smallest id in it.  Texts without words (null, empty,
    blank) share fingerprint zero, which links like any other.  Null ids take part and are
    never the smallest unless all are null.  Other columns do not pass through.
    """
    rows = reliable_checkpoint(fingerprints(docs, words))
    distinct = rows.groupBy("print").agg(F.min("doc_id").alias("low"))
    named = _rooted(distinct, distinct.select("print"), limit)
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    return (rows.join(named.select("print", "root").join(lowest, "root"), "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def first_of_components(docs: DataFrame, words: int = SHINGLE_WORDS, limit: int = MAX_BITS) -> DataFrame:
    """The first document of each component of :func:`near_duplicates`, by id and then by the text's SHA-256.

    Returns ``doc_id``, ``digest`` and ``copies``, the number of rows that repeat both.  Different
    texts may share an id.  A null id comes after all others.
    """
    rows = reliable_checkpoint(fingerprints(docs, words, digests=True))
    known = rows.groupBy("print", "doc_id", "digest").agg(F.count("*").alias("copies"))
    distinct = known.groupBy("print").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "copies")).alias("first"))
    named = _rooted(distinct, rows.select("print").distinct(), limit)
    return named.groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.digest", "first.copies")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy components of all documents: three-word shingles, at most three differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
