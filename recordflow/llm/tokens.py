"""Token ids of whole documents, and their bytes again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm.bytebpe import encoder

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> bytes:
    """Content of a rank file (under 1 MB), read once where the job starts and sent with its tasks.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """An id and a text per row become the id, ``n_tokens``, ``token_ids`` and ``token_ends``."""
    bpe = encoder(ranks)
    for batch in batches:
        for part in _slices(batch):
            packed = list(bpe.encode_packed(part.column(1).to_pylist()))
            ends = [bpe.ends(np.frombuffer(p, "<u4")).astype("<u4").tobytes() for p in packed]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary()), pa.array(ends, pa.binary())],
                [part.schema.names[0], "n_tokens", "token_ids", "token_ends"])


def decode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Add ``decoded`` to rows with ``token_ids`` and ``token_ends``."""
    bpe = encoder(ranks)
    for batch in batches:
        for part in _slices(batch):
            packed = zip(part.column("token_ids").to_pylist(), part.column("token_ends").to_pylist())
            raw = [None if ids is None or ends is None else bpe.decode(np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4")) for ids, ends in packed]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(raw, pa.binary())], [*part.schema.names, "decoded"])


def _columns(rows: DataFrame, more: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + [more])


def encode_documents(docs: DataFrame, ranks: bytes, text_col: str = "text", id_col: str = "doc_id", decoded: bool = False) -> DataFrame:
    """``id_col``, ``n_tokens``, ``token_ids`` and ``token_ends`` per row.

    ``token_ends`` holds the byte offset at which each token ends, to decode the text or any
    part of it.  Both are packed as little-endian unsigned 32-bit integers.  A null text counts
    as empty and has no tokens.  Rows, ids and repeats stay as they are; other columns do not
    pass through.  With ``decoded`` the tokens are decoded again in the same pass, as
    ``decode_documents`` does, to prove that nothing was lost.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encode_batches(batches, ranks)
        return decode_batches(tokens, ranks) if decoded else tokens

    schema = _columns(docs.select(id_col), "n_tokens bigint, token_ids binary, token_ends binary" + ", decoded binary" * decoded)
    return docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(run, schema)


def decode_documents(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that ``token_ids`` and ``token_ends`` stand for.

    Both may be cut to the same run of tokens, which is then decoded alone.  Nulls give null.
    """
    return tokens.mapInArrow(lambda batches: decode_batches(batches, ranks), _columns(tokens, "decoded binary"))


def _slices(batch: pa.RecordBatch, rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Short pieces of a batch, so that a task holds few results at a time."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both per document."""
    tokens = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks(), decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
