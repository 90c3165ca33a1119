"""Bounded slices of text and word splitting for Arrow tasks over documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text handled at once inside a task; a longer single text forms its own slice.
SLICE_BYTES = 8 << 20


def unused(docs: DataFrame, name: str) -> str:
    """``name``, changed if ``docs`` has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        held = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(held, dtype=np.int64) // size
        starts = [0, *(np.nonzero(np.diff(group))[0] + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)


def bytes_of(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (data[bounds[0] : bounds[-1]].to_pybytes() if data else b""), bounds - bounds[0]


def texts_from(data: bytes, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``."""
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one flat array, and where each text's words begin and end.

    A word is a run of characters other than space and U+0009 to U+000D.  A null
    text has no words.  The second value has one entry more than there are texts.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    bounds = split.offsets.to_numpy()
    flat = split.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int64)))
    return flat.filter(filled), before[bounds - bounds[0]]
