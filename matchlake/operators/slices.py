"""Split Arrow batches by size to limit memory use in steps that copy their input."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield zero-copy slices of at most ``max_bytes``, preserving row order. An oversized row gets its own batch."""
    for batch in batches:
        if batch.nbytes > max_bytes and (midpoint := batch.num_rows // 2):
            yield from slices(
                (batch.slice(0, midpoint), batch.slice(midpoint)), max_bytes
            )
        else:
            yield batch
