"""Exact top-k search by inner product, using the threshold algorithm of Fagin, Lotem and Naor (2003).

Each candidate shard keeps one sorted list per dimension. A query scans each list in decreasing order of score
contribution and looks up the full vector of each candidate it encounters. The values at the current depth give an
upper bound on the score of any unseen candidate, so the scan stops once that bound falls below the k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64

from matchlake.llm.arrays import expand_runs, flatten
from matchlake.llm.corpus import deduplicate_by_key, compute_shard_count
from matchlake.operators.windows import top_per_group

SCALE = 256
SHARD_SIZE = 16_384

_QUERY_BATCH_SIZE = 128
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MAX_EXACT_FLOAT_INT = 2.0**53


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = SCALE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates. Inputs are (vec_id, embedding).

    Each component x is quantized to floor(scale * x), and the score is the exact inner product, clamped to the
    range of a long. Ties go to the smaller id, and a query never matches its own id. Rows with a null id, a null
    vector, or a null or non-finite component are dropped, and rows are deduplicated by id. Shorter vectors are
    zero-padded. If a query has fewer than ``k`` candidates, all are returned.

    Every query block is cogrouped with every candidate shard; each holds up to about ``shard_size`` vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_blocks = max(math.ceil(queries.count() / shard_size), 1)
    num_shards = compute_shard_count(
        candidates.sparkSession, candidates.count(), shard_size
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
        )
        return df.withColumn(
            replica_col, expr(f"explode(sequence(0, {num_replicas - 1}))")
        ).groupBy("block", "shard")

    cogrouped = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(
        bucket_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    )
    shard_results = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, scale),
        "query_id long, vec_id long, score long",
    )
    top_results = top_per_group(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k
    )
    return top_results.select("query_id", col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """The vectors of one shard, with a sorted index for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._ascending = np.argsort(vectors, axis=0).astype(np.int32)

    def best(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices, their scores and the scan depth. Ties go to the lower index.

        Queries are scanned together and share vector lookups. The depth doubles between upper-bound checks.
        """
        size, dimensions = self._vectors.shape
        rows = np.full((len(queries), k), size)
        scores = np.full((len(queries), k), _LOWEST)
        depths = np.zeros(len(queries), np.int64)
        unseen = np.ones(size, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            active_queries = queries[active]
            next_depth = min(2 * depth + 1, size)
            highest = self._ascending[::-1][depth:next_depth]
            lowest = self._ascending[depth:next_depth]
            scanned = np.append(
                highest[:, (active_queries >= 0).any(axis=0)],
                lowest[:, (active_queries < 0).any(axis=0)],
            )
            new_rows = np.unique(scanned[unseen[scanned]])
            unseen[new_rows] = False
            rows[active], scores[active] = _select_top_k(
                np.hstack(
                    [
                        rows[active],
                        np.broadcast_to(new_rows, (len(active), len(new_rows))),
                    ]
                ),
                np.hstack(
                    [
                        scores[active],
                        _as_long(active_queries @ self._vectors[new_rows].T),
                    ]
                ),
                k,
            )
            frontier = self._vectors[
                np.where(active_queries >= 0, highest[-1], lowest[-1]),
                np.arange(dimensions),
            ]
            depths[active] = depth = next_depth
            # Keep scanning on equality: an unseen vector with the k-th score could still win the tie-break.
            active = active[
                _as_long((active_queries * frontier).sum(axis=1)) >= scores[active, -1]
            ]
        return rows, scores, depths


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return deduplicate_by_key(vectors, "vec_id", "embedding").filter(is_finite)


def _search_shard(block: pa.Table, shard: pa.Table, k: int, scale: float) -> pa.Table:
    """Return a shard's top candidates for each query in a block. Fetch k + 1, since self-matches are dropped."""
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        queries, vectors = _quantize(block, shard, scale)
        index = SortedLists(vectors)
        for start in range(0, len(block), _QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
            rows, scores, _ = index.best(queries[batch_slice], min(k + 1, len(shard)))
            query_ids = np.broadcast_to(
                block["vec_id"].to_numpy()[batch_slice, None], rows.shape
            )
            candidate_ids = shard["vec_id"].to_numpy()[rows]
            results.append(
                np.stack([query_ids, candidate_ids, scores])[
                    :, query_ids != candidate_ids
                ]
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _quantize(block: pa.Table, shard: pa.Table, scale: float) -> list[np.ndarray]:
    """Quantize both tables to equal-width matrices, using floats if scores stay exact and Python ints otherwise."""
    values, offsets = flatten(
        pa.concat_tables([block, shard], promote_options="permissive")["embedding"]
    )
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), max(sizes.max(), 1)))
    with np.errstate(over="ignore"):
        matrix[expand_runs(sizes)] = np.nan_to_num(np.floor(scale * values))
    if np.abs(matrix).max() >= math.sqrt(_MAX_EXACT_FLOAT_INT / matrix.shape[1]):
        matrix = np.frompyfunc(int, 1, 1)(matrix)
    return np.split(matrix, [len(block)])


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LOWEST, _HIGHEST) if scores.dtype == object else scores
    ).astype(np.int64)


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` row indices and scores, ordered by descending score and then by row index."""
    meets_cutoff = scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    query_indices = np.nonzero(meets_cutoff)[0]
    rows = rows[meets_cutoff]
    scores = scores[meets_cutoff]
    top_indices = np.lexsort((rows, ~scores, query_indices))[
        expand_runs(meets_cutoff.sum(axis=1))[1] < k
    ]
    return rows[top_indices].reshape(-1, k), scores[top_indices].reshape(-1, k)
