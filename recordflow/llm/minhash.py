"""Near duplicates by an LSH forest over MinHash signatures.

A document is the set of its distinct word shingles; two documents link when their sets
overlap enough.  The steps:

1. Each distinct set gets a signature of 64 MinHash values.
2. The forest holds 16 sorted orders of all signatures, each starting at another value.  Sets
   whose longest common prefix in an order reaches the depth of their region are neighbours.
   The depth adapts: a region is everything that shares one value, unless it is crowded; then
   it is split by the next value, and so on.
3. Neighbours whose signatures agree well enough to be candidates form clusters.
4. Within clusters the full sets are compared, which decides all links.  A cluster too large
   for one task is compared region by region.

Two sets of similarity 0.8 share a region in an order with probability 0.8 for each level of
its depth.  They miss each other in all orders once in 10^11 times at depth one, and once in
10^5 at depth three.  Sets that fill a region even at full depth are cut into chunks, and all
pairs of chunks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.llm.components import connected_components
from recordflow.llm.runs import whole_runs
from recordflow.runtime import materialise, released_tables, reliable_checkpoint

SHINGLE_WORDS, SIMILARITY_PERCENT = 4, 80
VALUES, ORDERS = 64, 16
DEPTHS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64)
#: Sets of a region or cluster that one task compares with each other.
CROWDED = 1000
#: Of 64 values, sets of similarity 0.8 agree on fewer than this once in a million times.
AGREEING = 35
_MULTIPLIERS, _OFFSETS = np.random.default_rng(13).integers(0, 1 << 64, (2, VALUES, 1), np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_AT_ONCE = 2048


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text, ASCII letters in lower case."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    width = min(words, len(tokens))
    if not width:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    mixed = np.full(len(tokens) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set: for each of 64 random orders of all hashes, a digest of its first one."""
    low = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), _AT_ONCE):
        low = np.minimum(low, (shingles[at:at + _AT_ONCE] * _MULTIPLIERS + _OFFSETS).min(axis=1))
    return ((low ^ (low >> np.uint64(29))) * _MIX >> np.uint64(32)).astype(np.uint32)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_key``, ``values`` and ``sketch`` (one byte of each value) of every row."""
    names = ["doc_id", "text_key", "n_shingles", "set_key", "values", "sketch"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, values, sketches = [], [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), words)
                sizes.append(len(found))
                keys.append(xxhash.xxh3_128_digest(found))
                values.append((made := signature(found)).tobytes())
                sketches.append(made.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                                              *(pa.array(x, pa.binary()) for x in (keys, values, sketches))], names)

    return (docs.select(F.col("doc_id").cast("bigint"), _text_key(), "text")
            .mapInArrow(run, "doc_id bigint, text_key binary, n_shingles bigint, set_key binary, values binary, sketch binary"))


def _text_key() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key")


def _regions(sets: DataFrame) -> DataFrame:
    """Regions of the forest: ``region``, ``set_key`` and ``sketch``, turned to start where the order does.

    A set lies in one region of each order, or in several where even equal signatures crowd.
    """
    def turned(name: str, width: int) -> Column:
        start = F.col("order") * (VALUES // ORDERS * width)
        return F.concat(F.substring(name, start + 1, F.lit(VALUES * width)), F.substring(name, F.lit(1), start))

    rows = sets.withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))))
    settled = []
    for depth in DEPTHS:
        rows = rows.withColumn("region", F.xxhash64("order", F.substring(turned("values", 4), 1, 4 * depth)))
        crowded = materialise(rows.groupBy("region").count().where(F.col("count") > CROWDED))
        settled.append(rows.join(crowded, "region", "left_anti"))
        if crowded.isEmpty():
            break
        # Written, or each deeper level would split these rows again from the first level on.
        rows = materialise(rows.join(crowded.select("region"), "region", "left_semi"))
    else:
        chunks = F.ceil(F.col("count") / (CROWDED // 2))
        rows = (rows.join(crowded, "region").withColumn("own", F.pmod(F.xxhash64("set_key"), chunks))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), chunks - 1)))
                .withColumn("region", F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))))
        settled.append(rows)
    columns = ["region", "set_key", turned("sketch", 1).alias("sketch")]
    out = settled[0].select(*columns)
    for part in settled[1:]:
        out = out.union(part.select(*columns))
    return out


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the sets of each region just as all its candidate pairs would.

    Rows come in the order of their signatures, so the longest common prefixes are met first;
    neighbours at one distance in that order are compared at a time.
    """
    for table, bounds in whole_runs(batches):
        keys, ends = table.column(1).chunk(0), np.repeat(bounds[1:], np.diff(bounds))
        sketch = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, VALUES)
        root = np.arange(len(ends))
        left = root
        for step in range(1, int(np.diff(bounds).max())):
            left = left[left + step < ends[left]]
            for at in range(0, len(left), 1 << 16):
                a = left[at:at + (1 << 16)]
                a = a[root[a] != root[a + step]]
                a = a[np.count_nonzero(sketch[a] == sketch[a + step], axis=1) >= AGREEING]
                b = a + step
                while len(a):
                    x, y = root[a], root[b]
                    np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
                    while not np.array_equal(up := root[root], root):
                        root = up
                    apart = root[a] != root[b]
                    a, b = a[apart], b[apart]
        moved = np.flatnonzero(root != np.arange(len(root)))
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(moved)), keys.take(pa.array(root[moved]))], ["a", "b"])


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Smallest position that each set is connected to by links of at least the similarity.

    Sets come by size, so that possible partners of one stand together.  Sets already
    connected aren't compared again.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(sizes)]
    marks = np.zeros(int(codes.max()) + 1, np.int32)
    root = np.arange(len(sets))
    for i in range(len(sets) - 1):
        stop = int(np.searchsorted(sizes * percent, sizes[i] * 100, side="right"))
        if stop <= i + 1 or (root[i + 1:stop] == root[i]).all():
            continue
        own = codes[starts[i]:starts[i + 1]]
        marks[own] = 1
        shared = np.add.reduceat(marks[codes[starts[i + 1]:starts[stop]]], starts[i + 1:stop] - starts[i + 1])
        marks[own] = 0
        near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1:stop] - shared)) + i + 1
        joined = np.unique(root[np.r_[i, near]])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _exact_links(clusters: DataFrame, percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the sets of each ``unit`` just as all links in it would."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_runs(batches):
            keys, packed = table.column(1).chunk(0), table.column(2)
            a, b = [], []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                if stop - start > 1:
                    sets = [np.frombuffer(x, np.uint64) for x in packed.slice(start, stop - start).to_pylist()]
                    by_size = np.argsort([len(s) for s in sets], kind="stable")
                    root = _linked([sets[i] for i in by_size], percent)
                    moved = np.flatnonzero(root != np.arange(len(root)))
                    a.append(start + by_size[moved])
                    b.append(start + by_size[root[moved]])
            if a:
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(np.concatenate(x))) for x in (a, b)], ["a", "b"])

    return clusters.repartition("unit").sortWithinPartitions("unit").select("unit", "set_key", "shingles").mapInArrow(run, "a binary, b binary")


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``set_key`` and ``shingles``, the packed set, of the ``wanted`` documents, once for each key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shingle_set(t.as_py(), words).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["set_key", "shingles"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), _text_key().alias("key"), "text")
    same = texts["id"].eqNullSafe(wanted["first.doc_id"]) & (texts["key"] == wanted["first.text_key"])
    return texts.join(wanted, same).select("set_key", "text").dropDuplicates(["set_key"]).mapInArrow(run, "set_key binary, shingles binary")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Documents are connected through chains of sets whose intersection holds at least
    ``percent`` of their union; a component carries the smallest id in it, and the document of
    that id is kept.  A text with fewer than ``words`` words is one shingle.  Without words
    (null, empty, blank) a row has no shingles and links with nothing.  Rows that repeat an id
    are told apart by their texts.  A null id is never the smallest unless all are null.
    Other columns do not pass through.
    """
    rows = reliable_checkpoint(_sketches(docs, words))
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    rows = rows.where("n_shingles > 0")
    ordered = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    sets = reliable_checkpoint(rows.groupBy("set_key").agg(F.min(ordered).alias("first"), F.first("values").alias("values"), F.first("sketch").alias("sketch")))
    with released_tables(docs.sparkSession):
        regions = _regions(sets)
        close = regions.repartition("region").sortWithinPartitions("region", "sketch").mapInArrow(_candidates, "a binary, b binary")
        clusters = materialise(connected_components(close))
        sizes = materialise(clusters.groupBy("root").count().where(F.col("count") > CROWDED))
        small = clusters.join(sizes, "root", "left_anti").select(F.col("node").alias("set_key"), F.xxhash64("root").alias("unit"))
        large = clusters.join(sizes, "root", "left_semi").withColumnRenamed("node", "set_key")
        split = large.join(regions, "set_key").select("set_key", F.xxhash64("root", "region").alias("unit"))
        whole = _whole_sets(docs, sets.join(clusters.select(F.col("node").alias("set_key")), "set_key", "left_semi"), words)
        linked = connected_components(_exact_links(whole.join(small.union(split), "set_key"), percent))
    rooted = (sets.select("set_key", "first.doc_id").join(linked.withColumnRenamed("node", "set_key"), "set_key", "left")
              .withColumn("root", F.coalesce("root", "set_key")))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    found = rows.join(rooted.select("set_key", "root").join(lowest, "root"), "set_key").select(*columns).union(alone.select(*columns))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word shingles, similarity of at least 0.8."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
