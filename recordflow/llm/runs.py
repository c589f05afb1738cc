"""Rows of a sorted partition, one whole run of equal keys after the other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that never end inside a run of their first column, and the bounds of their runs.

    The first column is a sorted long.  Only the run still open is held back.
    """
    held: list[pa.RecordBatch] = []

    def close() -> Iterator[tuple[pa.Table, np.ndarray]]:
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(0).to_numpy()
            yield table, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            held.append(batch.slice(0, last))
        if last or held and held[-1].column(0)[-1].as_py() != keys[-1]:
            yield from close()
            held = []
        held.append(batch.slice(last))
    yield from close()
