"""Cut Arrow batches of documents by the bytes of their texts, so a task's memory is bounded."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose texts hold at most `most` bytes; a longer text gets a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null text is empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def whole_groups(batches: Iterable[pa.RecordBatch], column: str, most: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of about `most` rows, from batches sorted by `column`, that never part equal values."""
    held: list[pa.RecordBatch] = []
    rows, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if rows + cut >= most and (cut or values[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows, last = rows + batch.num_rows, values[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
