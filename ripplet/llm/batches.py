"""Helpers to run numpy code over Arrow batches of texts in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, cut so that a slice holds at most ``max_bytes`` of
    ``column`` (or one row, if that row alone is longer)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # workers wait for their next task between stages


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Offset at which each run begins when runs of the given lengths stand end to end."""
    return np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64) if len(lengths) else \
        np.zeros(0, np.int64)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i]+1, ...`` (``lengths[i]`` numbers each), all in one array."""
    out = np.repeat(starts - run_starts(lengths), lengths)
    out += np.arange(len(out))
    return out


def sums_by_run(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values`` (along the first axis); 0 for empty runs."""
    out = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    full = lengths > 0
    if full.any():
        out[full] = np.add.reduceat(values, run_starts(lengths)[full], axis=0)
    return out
