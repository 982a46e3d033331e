"""Helpers for ragged NumPy and Arrow arrays, and for batching texts to fit in task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 4 * 1024 * 1024


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a column of non-null numeric lists."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Convert a (2, n) edge array to star edges that link each ID to the minimum ID in its connected component."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text. ``texts`` must not contain nulls."""
    return texts.cast(pa.large_binary()).to_pylist()


def map_text_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict | Iterator[dict]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns or yields dicts of columns, to blocks with about ``block_bytes`` of ``text``.

    Arrays derived from a text are many times its size, so blocks are sized by bytes rather than rows to bound memory.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = (
                sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
                // block_bytes
            )
            for start, stop in pairwise(
                np.flatnonzero(np.diff(block_ids, prepend=-1, append=-1))
            ):
                result = func(batch.slice(start, stop - start))
                yield from map(
                    pa.record_batch, [result] if isinstance(result, dict) else result
                )

    return df.mapInArrow(process_batches, schema)
