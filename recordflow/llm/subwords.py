"""What text classifiers share: hashed byte n-grams, bounded samples of labelled rows, and new columns from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DataType, StructType

_LETTERS = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


def letters(text: str) -> np.ndarray:
    """Bytes of a text in lower case between blanks; ASCII signs and digits become blanks."""
    return np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8)


def raw_bytes(text: str) -> np.ndarray:
    """Bytes of a text in lower case, signs and digits included."""
    return np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", np.uint8)


def hashed_grams(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Bucket of every run of ``n`` bytes, in order."""
    if len(data) < n:
        return np.empty(0, np.int64)
    width = len(data) - n + 1
    mixed = data[:width].astype(np.uint32)
    for k in range(1, n):
        mixed *= np.uint32(0x01000193)
        mixed += data[k:k + width]
    mixed *= np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(32 - bits)).astype(np.int64)


def add_columns(docs: DataFrame, reads: tuple[str, ...], new: str, compute: Callable[..., list[pa.Array]]) -> DataFrame:
    """``docs`` with the columns of the schema ``new``, which ``compute`` makes from the values of the columns ``reads``.

    Existing columns of the new names are replaced, in whatever case, as Spark can't tell cases apart.
    """
    added = DataType.fromDDL(new)
    kept = [f for f in docs.schema.fields if f.name.lower() not in added.names]
    places = [[f.name for f in kept].index(name) for name in reads]
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(*(batch.column(i).to_pylist() for i in places))], names)

    # Numbers as names, since a name may hold a dot.
    return docs.select([F.col(f"`{f.name}`").alias(str(i)) for i, f in enumerate(kept)]).mapInArrow(run, StructType([*kept, *added.fields]))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo; a null id counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def bounded_sample(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows in equal parts per label (all of a rare label), chosen by a hash of ``key``.

    Rows without a label are left out.  Labels are classes, so their counts are few.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {row[label]: row["count"] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    each = max(1, most // len(counts))
    share = F.lit(1.0)
    for value, n in counts.items():
        if n > each:
            share = F.when(F.col(label) == F.lit(value), F.lit(each / n)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key, F.lit(7)), F.lit(1 << 30)) < share * (1 << 30))
