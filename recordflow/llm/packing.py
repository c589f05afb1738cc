"""Pack token sequences of documents into windows of fixed length.

Documents are cut into pieces of at most one window.  Pieces are dealt at random into groups
of bounded size, and each group is packed by first-fit decreasing: the longest piece first,
each into the first window with room.  A tournament tree over the free room of all windows
finds that window in logarithmic time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.bytebpe import encoder
from recordflow.llm.tokens import read_ranks
from recordflow.runtime import reliable_checkpoint

WINDOW = 2048
END_ID = 1
#: Pieces packed together; larger groups leave fewer half-empty windows.
GROUP_PIECES = 16_384


def first_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; ties in length keep their order."""
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    room = [window] * (2 * leaves)
    bins, offsets = np.empty(n, np.int64), np.empty(n, np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        size, at = int(lengths[k]), 1
        while at < leaves:
            at *= 2
            if room[at] < size:
                at += 1
        bins[k], offsets[k] = at - leaves, window - room[at]
        room[at] -= size
        while at > 1:
            at //= 2
            best = max(room[2 * at], room[2 * at + 1])
            if room[at] == best:
                break
            room[at] = best
    return bins, offsets


def cut_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pieces of each document's token ids, the end id included.

    A null text counts as empty: one piece that holds the end id.  Every row is a document,
    also where ids repeat or are null.  ``with_ids`` adds the packed ids of each piece.
    """
    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, piece bigint" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end, step = encoder(ranks), np.array([end_id], "<u4").tobytes(), 4 * window
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc, packed in zip(batch.column(0).to_pylist(), bpe.encode_packed(batch.column(1).to_pylist())):
                packed += end
                for at in range(0, len(packed), step):
                    ids = packed[at:at + step]
                    rows.append((doc, at // 4, len(ids) // 4, zlib.crc32(ids), len(packed) // 4, number, *[ids] * with_ids))
                    number += 1
            columns = list(zip(*rows)) or [[]] * (6 + with_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(c, pa.binary()) for c in columns[6:]],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "piece"] + ["ids"] * with_ids)

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``sequence_length`` (after padding) to each piece.

    A sequence whose content is a power of two long needs no padding.
    """
    pieces = reliable_checkpoint(pieces)
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    kept = [f for f in pieces.schema.fields if f.name != "piece"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["sequence_id bigint, offset bigint, sequence_length bigint"])

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("piece")
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), window)
        filled = np.bincount(bins, rows["length"]).astype(np.int64)
        padded = np.where(filled & (filled - 1), window, filled)
        return rows[[f.name for f in kept]].assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets, sequence_length=padded[bins])

    return pieces.groupBy(F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("dealt")).applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Pack every document; columns are those of :func:`cut_documents` and :func:`pack_pieces`."""
    return pack_pieces(cut_documents(docs, ranks or read_ranks()))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
