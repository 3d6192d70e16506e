"""Cutting Arrow batches into parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4 << 20


def parts_by_bytes(batches: Iterator[pa.RecordBatch], column: int, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose values in ``column`` hold at most ``limit`` bytes together, or one longer value alone."""
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
        ends, at = np.cumsum(size), 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, ends[at] - size[at] + limit, "right")))
            yield batch.slice(at, end - at)
            at = end
