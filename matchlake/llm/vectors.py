"""Helpers for (vec_id, embedding) DataFrames and for converting embeddings to matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchlake.llm.arrays import expand_runs, flatten
from matchlake.llm.corpus import deduplicate_by_key

# True for a non-null vector with no null or non-finite components.
IS_FINITE_SQL = "coalesce(forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf')), false)"


def deduplicate_vector_ids(df: DataFrame) -> DataFrame:
    """Return one (vec_id, embedding) row per non-null id, keeping the greatest embedding among duplicates."""
    return deduplicate_by_key(
        df.select(col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )


def to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert finite vectors to a float64 matrix, zero-padded or truncated to ``width`` (default: the longest)."""
    values, offsets = flatten(embeddings)
    sizes = np.diff(offsets)
    width = sizes.max(initial=0) if width is None else width
    if (sizes == width).all():
        return values.astype(float).reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), max(width, sizes.max())))
    matrix[expand_runs(sizes)] = values
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
