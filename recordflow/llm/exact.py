"""Exact duplicates by sorting content.

Sampled splitters cut the order of contents into ranges, each range is sorted externally by
one task, and every row is compared in full with the row before it.  The order is: leading
characters, SHA-256 of the text, text, id.  A splitter holds the first two and the id, never a
whole text, so sampling stays small; the id lets a range end inside a large group of copies,
which is therefore spread over many tasks.  Runs at the ends of ranges are put together
afterwards; there are at most two for each range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordflow.runtime import reliable_checkpoint

LEADING_CHARS = 16
SCHEMA = "doc_id bigint, text_sha256 string, keep_id bigint, group_size bigint, first boolean, run bigint, edge string"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted range with their run of equal texts.

    The first and last run, which may go on in a neighbouring range, carry a number and, on
    their first row, the text.  Of the run still open only the ids are held.
    """
    base = TaskContext.get().partitionId() << 32
    text = digest = None
    ids: list[pa.Array] = []
    opened = 0

    def rows(keys: pa.Array, starts: np.ndarray, digests: pa.Array) -> dict:
        sizes = np.diff(np.r_[starts, len(keys)])
        first = np.zeros(len(keys), bool)
        first[starts] = True
        return {"doc_id": keys, "text_sha256": digests.take(pa.array(np.repeat(np.arange(len(starts)), sizes))),
                "keep_id": keys.take(pa.array(np.repeat(starts, sizes))), "group_size": pa.array(np.repeat(sizes, sizes)), "first": pa.array(first)}

    def batch_of(made: dict, run: int | None, edge: str | None) -> pa.RecordBatch:
        n = len(made["doc_id"])
        made["run"] = pa.array([run] * n, pa.int64())
        made["edge"] = pa.array([edge] + [None] * (n - 1), pa.string())
        return pa.RecordBatch.from_pydict(made)

    def close(edge: bool) -> pa.RecordBatch:
        keys = pa.concat_arrays(ids)
        return batch_of(rows(keys, np.array([0]), pa.array([digest])), base + opened if edge else None, text if edge else None)

    for batch in batches:
        if not batch.num_rows:
            continue
        keys, digests, texts = (batch.column(i) for i in range(3))
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        new[0] = text is None or texts[0].as_py() != text
        starts = np.flatnonzero(new)
        if not len(starts):
            ids.append(keys)
            continue
        if ids:
            if starts[0]:
                ids.append(keys[:starts[0]])
            yield close(edge=opened == 0)
            opened += 1
        if len(starts) > 1:
            if opened == 0:  # the first run of the range ends within its first batch
                ids, text, digest = [keys[:starts[1]]], texts[0].as_py(), digests[0].as_py()
                yield close(edge=True)
                opened, starts = 1, starts[1:]
            a, b = int(starts[0]), int(starts[-1])
            if b > a:
                yield batch_of(rows(keys[a:b], starts[:-1] - a, digests.take(pa.array(starts[:-1]))), None, None)
                opened += len(starts) - 1
        last = int(starts[-1])
        ids, text, digest = [keys[last:]], texts[last].as_py(), digests[last].as_py()
    if ids:
        yield close(edge=True)


def exact_duplicates(docs: DataFrame, text: Column | str = "text", id_col: str = "doc_id") -> DataFrame:
    """Group of equal texts of every row; the row with the largest id stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row for
    each input row.  A null text counts as empty.  ``text`` may be an expression that
    normalises first.  Exactly one row of a group is kept, also when rows repeat with their
    id; a null id is kept only when no other row of its group has one.  Other columns do not
    pass through.
    """
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), body.alias("text"))
    rows = rows.select("doc_id", F.sha2("text", 256).alias("digest"), "text", F.substring("text", 1, LEADING_CHARS).alias("lead"))
    last_first = F.col("doc_id").desc_nulls_last()
    ranges = rows.repartitionByRange("lead", "digest", last_first).sortWithinPartitions("lead", "digest", "text", last_first)
    marked = reliable_checkpoint(ranges.select("doc_id", "digest", "text").mapInArrow(_runs, SCHEMA))
    # At most two runs for each range, so what joins them is small at any size of the input.
    runs = (marked.filter("edge is not null").groupBy("edge")
            .agg(F.max("keep_id").alias("whole_keep"), F.sum("group_size").alias("whole_size"),
                 F.min_by("run", F.struct(F.col("keep_id").isNull(), -F.col("keep_id"), "run")).alias("winner"),
                 F.collect_list("run").alias("runs"))
            .select("whole_keep", "whole_size", "winner", F.explode("runs").alias("run")))
    return marked.join(F.broadcast(runs), "run", "left").select(
        "doc_id",
        F.when(F.col("winner").isNull(), F.col("keep_id")).otherwise(F.col("whole_keep")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("first") & (F.col("winner").isNull() | (F.col("winner") == F.col("run")))).alias("kept"),
        "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, compared as they are."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
