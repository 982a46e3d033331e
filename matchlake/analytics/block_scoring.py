"""Find each seeker's top candidates within a group, scored by mutual hobby ratings.

Seekers and candidates are hash-partitioned into blocks of bounded size. Each task scores a pair of blocks in memory
and keeps only the top k per seeker. This distributes large groups across the cluster without materializing the
cross join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from matchlake.model import MAX_RATING
from matchlake.operators.joins import lookup_join
from matchlake.storage.scratch import materialize

BLOCK_SIZE = 8_192
# Scoring this many seekers against a full block uses tens of MB of memory.
USERS_PER_BATCH = 256

_SCORE_COLUMNS = ("id", "wanted", "candidate_id", "own_score", "their_score")


class _SparseEntries(NamedTuple):
    """A list column in sparse coordinate (COO) format, sorted by row. Lists of plain ids get a weight of 1."""

    person: np.ndarray
    item: np.ndarray
    weight: np.ndarray


def best_per_block(
    seekers: DataFrame,
    candidates: DataFrame,
    likes: DataFrame,
    group: Sequence[str],
    count: int,
    block_size: int,
) -> DataFrame:
    """Return each seeker's top ``count`` candidates from every block in their group.

    Both inputs need ``id``, ``hobbies`` and ``ratings``. Excludes self-matches, already liked candidates, and
    candidates whose total score is below the seeker's threshold (``bar``, ignored if null).

    The output columns are (id, wanted, candidate_id, own_score, their_score).
    """

    def count_blocks(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy(*group).agg(ceil(F.count("*") / block_size).alias(f"{axis}s"))

    block_counts = materialize(
        count_blocks(seekers, "row").join(
            count_blocks(candidates, "column"), list(group)
        )
    )

    def assign_blocks(df: DataFrame, axis: str) -> DataFrame:
        return lookup_join(df, block_counts, group, "inner").withColumn(
            axis, pmod(xxhash64("id"), f"{axis}s")
        )

    def replicate_across_blocks(df: DataFrame, axis: str) -> DataFrame:
        return df.withColumn(axis, explode(sequence(lit(0), col(f"{axis}s") - 1)))

    # Collect each seeker's likes per candidate block to bound the array size.
    candidates = assign_blocks(candidates, "column")
    likes_by_block = (
        lookup_join(
            likes,
            candidates.select("id", *group, "column"),
            {"liked_nutzer_id": "id"},
            "inner",
        )
        .groupBy(col("liker_id").alias("id"), *group, "column")
        .agg(collect_list("liked_nutzer_id").alias("liked"))
    )
    seekers = replicate_across_blocks(assign_blocks(seekers, "row"), "column").join(
        likes_by_block, ["id", *group, "column"], "left"
    )

    def score_tile(seeker_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _select_top_candidates(
            seeker_block, candidate_block.sort_by("id"), count
        )

    tile_key = [*group, "row", "column"]
    # Both sides derive from the same table, so alias the columns to avoid ambiguous references in the cogroup.
    replicated_candidates = replicate_across_blocks(candidates, "row").select(
        [col(c).alias(c) for c in (*tile_key, "id", "hobbies", "ratings")]
    )
    tiles = seekers.groupBy(*tile_key).cogroup(replicated_candidates.groupBy(*tile_key))
    return tiles.applyInArrow(
        score_tile, ", ".join(f"{name} bigint" for name in _SCORE_COLUMNS)
    )


def _select_top_candidates(
    seekers: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    """Return each seeker's top candidates. ``candidates`` must be sorted by id, so ties go to the smallest id."""
    candidate_ids = candidates["id"].to_numpy()
    hobbies = _flatten_list_column(candidates["hobbies"])
    ratings = _flatten_list_column(candidates["ratings"])
    results = [np.empty((len(_SCORE_COLUMNS), 0), np.int64)]
    for start in range(0, len(seekers) if len(candidates) else 0, USERS_PER_BATCH):
        batch = seekers.slice(start, USERS_PER_BATCH)
        seeker_ids = batch["id"].to_numpy()
        wanted = batch["wanted"].to_numpy()
        rows = np.arange(len(batch))
        shape = (len(batch), len(candidates))
        own_scores = _compute_hobby_dot_products(
            _flatten_list_column(batch["ratings"]), hobbies, shape
        )
        their_scores = _compute_hobby_dot_products(
            _flatten_list_column(batch["hobbies"]), ratings, shape
        )
        totals = own_scores + their_scores

        excluded_score = np.iinfo(totals.dtype).min
        for seeker_rows, excluded_ids in (
            (rows, seeker_ids),
            _flatten_list_column(batch["liked"])[:2],
        ):
            columns, found_mask = _lookup_sorted(excluded_ids, candidate_ids)
            totals[seeker_rows[found_mask], columns] = excluded_score
        thresholds = np.maximum(
            batch["bar"].fill_null(excluded_score).to_numpy(), excluded_score + 1
        )
        for _ in range(count):
            best_idx = totals.argmax(axis=1)
            scores = np.stack(
                [
                    seeker_ids,
                    wanted,
                    candidate_ids[best_idx],
                    own_scores[rows, best_idx],
                    their_scores[rows, best_idx],
                ]
            )
            results.append(scores[:, totals[rows, best_idx] >= thresholds])
            totals[rows, best_idx] = excluded_score
    return pa.table(list(np.hstack(results)), names=_SCORE_COLUMNS)


def _flatten_list_column(lists: pa.ChunkedArray) -> _SparseEntries:
    lists = lists.combine_chunks()
    row_indices = pc.list_parent_indices(lists).to_numpy()
    values = lists.flatten()
    if pa.types.is_struct(values.type):
        return _SparseEntries(
            row_indices, *(field.to_numpy() for field in values.flatten())
        )
    return _SparseEntries(row_indices, values.to_numpy(), np.ones(len(values)))


def _compute_hobby_dot_products(
    left: _SparseEntries, right: _SparseEntries, shape: tuple[int, int]
) -> np.ndarray:
    """Return the pairwise dot products of the hobby weight vectors in ``left`` and ``right``."""
    offsets = np.arange(len(left.person)) - np.searchsorted(left.person, left.person)
    max_length = offsets.max(initial=-1) + 1
    # Memory bandwidth is the bottleneck, so use the narrowest integer type that fits the sum of two dot products.
    dtype = np.min_scalar_type(-2 * MAX_RATING * (max_length + 1))

    hobbies, hobby_indices = np.unique(left.item, return_inverse=True)
    right_by_hobby = np.zeros((len(hobbies), shape[1]), dtype)
    hobby_rows, found_mask = _lookup_sorted(right.item, hobbies)
    right_by_hobby[hobby_rows, right.person[found_mask]] = right.weight[found_mask]

    dot_products = np.zeros(shape, dtype)
    weights = left.weight.astype(dtype)
    for offset in range(max_length):
        entry_mask = offsets == offset
        dot_products[left.person[entry_mask]] += (
            right_by_hobby[hobby_indices[entry_mask]] * weights[entry_mask, None]
        )
    return dot_products


def _lookup_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``sorted_keys`` of the values found, and a mask over ``values`` marking them."""
    positions = np.searchsorted(sorted_keys, values)
    found_mask = positions < np.searchsorted(sorted_keys, values, side="right")
    return positions[found_mask], found_mask
