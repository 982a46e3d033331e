"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Centred moments are computed per partition in one pass and merged by tree aggregation. Only the covariance, whose size
is independent of the row count, is collected. The driver decomposes it and broadcasts the resulting projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, posexplode_outer, spark_partition_id

from matchlake.llm.arrays import to_list_array
from matchlake.llm.qdwh import eigen_decomposition
from matchlake.llm.vectors import (
    IS_FINITE_SQL,
    to_padded_matrix,
    deduplicate_vector_ids,
)

COMPONENTS = 32
MAX_MERGE_BYTES = 32 * 1024 * 1024

_MOMENTS_SCHEMA = "rows long, mean array<double>, scatter array<double>"


class Moments(NamedTuple):
    """The count, mean and scatter matrix (sum of outer products of deviations from the mean) of a set of vectors."""

    rows: int = 0
    mean: np.ndarray = np.zeros(0)
    scatter: np.ndarray = np.zeros((0, 0))

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows, centring them first to avoid catastrophic cancellation."""
        mean = matrix.sum(axis=0) / max(len(matrix), 1)
        centred = matrix - mean
        return cls(len(matrix), mean, centred.T @ centred)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance (divided by n)."""
        return self.scatter / max(self.rows, 1)

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of vectors (Chan, Golub and LeVeque, 1979)."""
        current, other = (
            part._padded(max(len(self.mean), len(other.mean))) for part in (self, other)
        )
        weight = other.rows / max(current.rows + other.rows, 1)
        delta = other.mean - current.mean
        scatter = (
            current.scatter
            + other.scatter
            + current.rows * weight * np.outer(delta, delta)
        )
        return Moments(
            current.rows + other.rows, current.mean + weight * delta, scatter
        )

    def _padded(self, width: int) -> Moments:
        padding = (0, width - len(self.mean))
        return Moments(
            self.rows, np.pad(self.mean, padding), np.pad(self.scatter, padding)
        )


class WhiteningModel(NamedTuple):
    """The count and mean of the training vectors, and each component's axis, variance and explained variance ratio."""

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> WhiteningModel:
    """Fit up to ``components`` leading principal components on all (vec_id, embedding) rows.

    Rows with a null id, a null vector, or a null or non-finite entry are dropped, and rows are deduplicated by id.
    Shorter vectors are zero-padded. Zero-variance directions cannot be whitened and are excluded, so fewer than two
    distinct vectors yield no components. Components with equal variances get arbitrary orthogonal axes.
    """
    if components < 1:
        raise ValueError("at least one component must be kept")
    moments = compute_moments(
        deduplicate_vector_ids(vectors).filter(IS_FINITE_SQL), "embedding"
    )
    variances, axes = eigen_decomposition(moments.covariance)
    tolerance = len(variances) * np.finfo(float).eps
    noise_floor = tolerance * variances.sum() + tolerance**2 * (
        moments.mean @ moments.mean
    )
    top_variances = variances[variances > noise_floor][:components]
    return WhiteningModel(
        moments.rows,
        moments.mean,
        axes[:, : len(top_variances)],
        top_variances,
        top_variances / moments.covariance.trace(),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return (vec_id, embedding, whitened) for rows valid for fitting. Entries beyond the model's width are ignored."""
    broadcast_projection = vectors.sparkSession.sparkContext.broadcast(
        (model.mean, model.axes / np.sqrt(model.variances))
    )

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, scaled_axes = broadcast_projection.value
        for batch in batches:
            whitened = (
                to_padded_matrix(batch["embedding"], len(mean)) - mean
            ) @ scaled_axes
            offsets = whitened.shape[1] * np.arange(len(batch) + 1)
            yield batch.append_column(
                "whitened", to_list_array(whitened.ravel(), offsets)
            )

    valid_vectors = deduplicate_vector_ids(vectors).filter(IS_FINITE_SQL)
    return valid_vectors.mapInArrow(
        project, f"{valid_vectors.schema.toDDL()}, whitened array<double>"
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` column's covariance and the identity matrix."""
    covariance = compute_moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_moments(
    df: DataFrame, column: str, max_merge_bytes: int = MAX_MERGE_BYTES
) -> Moments:
    """Compute the moments of a finite vector column, merging at most about ``max_merge_bytes`` per task or driver."""
    df = df.select(column)
    width = max((size for (size,) in df.select(F.size(column)).head(100)), default=0)
    fan_in = max(max_merge_bytes // (8 * max(width, 1) ** 2), 2)
    num_parts = df.rdd.getNumPartitions()
    partials = df.mapInArrow(_task_moments, _MOMENTS_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    while num_parts > fan_in:
        groups = partials.withColumn("part", expr(f"int(part div {fan_in})")).groupBy(
            "part"
        )
        partials = groups.applyInArrow(_group_moments, f"{_MOMENTS_SCHEMA}, part int")
        num_parts = math.ceil(num_parts / fan_in)
    return _merge_moments(partials.toArrow().sort_by("part"))


def quantize_vectors(
    vectors: DataFrame, steps: int, offset: int
) -> tuple[DataFrame, Column]:
    """Return the valid vectors with each entry c quantized to floor(steps * c) + offset, and a distance column.

    For n vectors with per-dimension sums S, the column is the scaled squared distance from the mean: the sum of
    (n * x - S)^2 over the entries x of ``embedding``. It is exact, or null if it overflows a long.
    """
    scaled = (
        deduplicate_vector_ids(vectors)
        .filter(IS_FINITE_SQL)
        .withColumn("cells", expr(f"transform(embedding, c -> {steps}D * c)"))
    )
    entries = scaled.select(posexplode_outer("cells"))
    totals = (
        entries.groupBy("pos")
        .agg(F.count("*"), F.sum(floor("col").cast("decimal(28, 0)")))
        .collect()
    )
    n = sum(count for position, count, _ in totals if not position)
    sums = [
        int(total) + n * offset
        for _, _, total in sorted(row for row in totals if row.pos is not None)
    ]

    padded = f"concat(cells, array_repeat(0D, {len(sums)} - size(cells)))"
    quantized = scaled.selectExpr(
        "vec_id", f"transform({padded}, c -> floor(c) + {offset}D) AS embedding"
    )
    # Compute n * x - S as n * (x - S div n) - S mod n, so intermediate values stay small for any offset.
    mean_structs = ", ".join(
        f"named_struct('whole', {total // n}BD, 'rest', {total % n}L)" for total in sums
    )
    means = (
        f"try_cast(array({mean_structs}) AS array<struct<whole: bigint, rest: bigint>>)"
    )
    deviation = f"try_subtract(try_multiply({n}L, try_subtract(try_cast(x AS bigint), mean.whole)), mean.rest)"
    deviations = f"zip_with(embedding, {means}, (x, mean) -> {deviation})"
    return quantized, expr(
        f"aggregate({deviations}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    )


def _task_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_moments = (Moments.of(to_padded_matrix(batch[0])) for batch in batches)
    yield from _moments_to_table(
        reduce(Moments.merge, batch_moments, Moments())
    ).to_batches()


def _group_moments(parts: pa.Table) -> pa.Table:
    return _moments_to_table(_merge_moments(parts)).append_column(
        "part", parts["part"][:1]
    )


def _merge_moments(parts: pa.Table) -> Moments:
    merged = Moments()
    for row_count, mean, scatter in zip(
        parts["rows"].to_pylist(), parts["mean"], parts["scatter"], strict=True
    ):
        shape = (len(mean), len(mean))
        merged = merged.merge(
            Moments(
                row_count,
                mean.values.to_numpy(),
                scatter.values.to_numpy().reshape(shape),
            )
        )
    return merged


def _moments_to_table(moments: Moments) -> pa.Table:
    return pa.table(
        {
            "rows": [moments.rows],
            "mean": [moments.mean],
            "scatter": [moments.scatter.ravel()],
        }
    )
