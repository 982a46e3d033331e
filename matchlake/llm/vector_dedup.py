"""Near-duplicate detection for embeddings: vectors that share a spherical-cap filter are compared exactly.

Only ids are shuffled by filter; embeddings are joined in for the few filters that are shared. Candidate pairs are not
materialized. Tasks compare tiles, count each pair at its first shared filter, and emit link counts and spanning edges.

Two kinds of large group skip internal comparisons. Identical vectors are collapsed to one representative. Vectors
within half the threshold angle of a centroid form a *core* and are all linked by the triangle inequality.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    first,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from matchlake.llm.arrays import expand_runs, flatten, to_star_edges
from matchlake.llm.cap_filters import CapFilters
from matchlake.llm.corpus import checkpoint_step
from matchlake.llm.vectors import (
    IS_FINITE_SQL,
    to_padded_matrix,
    normalize_rows,
    deduplicate_vector_ids,
)
from matchlake.operators.frames import empty_frame, union_all
from matchlake.operators.graph import connected_components
from matchlake.operators.joins import lookup_join, prefilter

MIN_COSINE = 0.95
RECALL = 0.99
TILE_SIZE = 256

_DENSE_FILTER_THRESHOLD = 8
_DECODE_BATCH_SIZE = 2048
_ROUNDING_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (vec_id, n_links, component_id) for each (vec_id, embedding) row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. Pairs at the
    threshold are found with probability ``recall``, closer pairs with higher probability, and identical vectors
    always. ``n_links`` is a vector's degree, and ``component_id`` is the smallest id in its connected component.

    Null, empty and zero vectors, and those with a null or non-finite entry, have no links. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    digest = f"if({IS_FINITE_SQL} AND exists(embedding, x -> x <> 0), (xxhash64(embedding), xxhash64(1, embedding)), NULL)"
    hashed = deduplicate_vector_ids(vectors).withColumn("digest", expr(digest))
    by_digest = hashed.dropna(subset="digest").groupBy("digest")
    distinct = checkpoint_step(
        by_digest.agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )

    links = checkpoint_step(
        find_links(distinct.drop("digest"), min_cosine, recall, tile_size)
    )
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("id", "lower"))
    clustered = (
        distinct.drop("embedding")
        .join(degrees, "id", "left")
        .join(components, "id", "left")
    )
    return lookup_join(
        hashed.drop("embedding"), clustered.filter("copies > 1 OR links > 0"), "digest"
    ).selectExpr(
        "vec_id",
        "zeroifnull(copies - 1) + zeroifnull(links) AS n_links",
        "coalesce(component, id, vec_id) AS component_id",
    )


def drop_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Keep the (vec_id, embedding) row with the smallest id in each group of near duplicates."""
    duplicates = find_near_duplicate_vectors(vectors, min_cosine).filter(
        "vec_id <> component_id"
    )
    return deduplicate_vector_ids(vectors).join(
        checkpoint_step(duplicates.select("vec_id")), "vec_id", "left_anti"
    )


def find_links(
    distinct: DataFrame, min_cosine: float, recall: float, tile_size: int
) -> DataFrame:
    """Return (id, links, lower) rows for a materialized DataFrame of (id, copies, embedding).

    A vector's ``links`` sum to the total ``copies`` of its neighbours. The (``id``, ``lower``) edges have the same
    connected components as the full similarity graph.
    """
    count, width = distinct.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    entries = find_shared_filters(
        distinct, CapFilters.design(count, width, min_cosine, recall)
    )
    members = assign_cores(distinct, entries, min_cosine)
    compare = partial(_compare_tiles, min_cosine=min_cosine, width=width)
    verified = build_tile_pairs(distinct, entries, members, tile_size).mapInArrow(
        compare, "id long, links long, lower long"
    )
    totals = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("id").alias("lower")
    )
    return union_all(
        [
            verified,
            lookup_join(members, totals, "core").selectExpr(
                "id", "total - copies AS links", "lower"
            ),
        ]
    )


def find_shared_filters(distinct: DataFrame, filters: CapFilters) -> DataFrame:
    """Return (id, filter, size) for filters passed by multiple vectors, deduplicating filters with the same members."""
    broadcast_filters = distinct.sparkSession.sparkContext.broadcast(filters)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = broadcast_filters.value.words.shape[-1]
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                rows, filter_ids = broadcast_filters.value.passed(
                    normalize_rows(to_padded_matrix(chunk["embedding"], width))
                )
                yield pa.record_batch(
                    [chunk["id"].take(rows), filter_ids], ["id", "filter"]
                )

    entries = checkpoint_step(
        distinct.select("id", "embedding").mapInArrow(decode, "id long, filter long")
    )
    sizes = checkpoint_step(
        entries.groupBy("filter").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared_entries = checkpoint_step(
        lookup_join(
            prefilter(sizes.select("filter"))(entries), sizes, "filter", "inner"
        )
    )
    fingerprints = shared_entries.groupBy("filter").agg(
        expr("(count(*), min(id), bit_xor(xxhash64(id))) AS contents")
    )
    unique_filters = fingerprints.groupBy("contents").agg(
        F.min("filter").alias("filter")
    )
    return checkpoint_step(
        lookup_join(shared_entries, unique_filters, "filter", "left_semi")
    )


def assign_cores(
    distinct: DataFrame, entries: DataFrame, min_cosine: float
) -> DataFrame:
    """Return (id, copies, core) for vectors in dense filters that are within half the threshold angle of their centroid.

    Each vector is assigned to the largest filter passed by itself or by any vector it shares a dense filter with.
    """
    dense_entries = entries.filter(col("size") > _DENSE_FILTER_THRESHOLD)
    if dense_entries.isEmpty():
        return empty_frame(distinct.sparkSession, "id long, copies long, core long")
    largest_by_id = dense_entries.groupBy("id").agg(
        F.max(struct("size", "filter")).alias("fullest")
    )
    largest_by_filter = (
        dense_entries.join(largest_by_id, "id")
        .groupBy("filter")
        .agg(F.max("fullest").alias("fullest"))
    )
    assignments = (
        lookup_join(dense_entries, largest_by_filter, "filter")
        .groupBy("id")
        .agg(F.max("fullest")["filter"].alias("core"))
    )
    norm = expr("aggregate(embedding, 0D, (total, x) -> hypot(total, x))")
    with_norm = distinct.join(assignments, "id").withColumn("length", norm)
    unit_vectors = checkpoint_step(with_norm).selectExpr(
        "id", "copies", "core", "transform(embedding, x -> x / length) AS unit"
    )

    sums = (
        unit_vectors.select("core", posexplode("unit"))
        .groupBy("core", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("core").agg(
        expr("sort_array(collect_list((pos, sum))).sum AS centre"),
        expr("sqrt(sum(sum * sum)) AS length"),
    )
    dot_product = expr(
        "aggregate(zip_with(unit, centre, (x, y) -> zeroifnull(x * y)), 0D, (total, x) -> total + x)"
    )
    in_core = dot_product > (math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN) * col(
        "length"
    )
    return checkpoint_step(
        lookup_join(unit_vectors, centroids, "core")
        .filter(in_core)
        .select("id", "copies", "core")
    )


def build_tile_pairs(
    distinct: DataFrame, entries: DataFrame, members: DataFrame, tile_size: int
) -> DataFrame:
    """Return the tile pairs to compare as (filter, tile, other), with a null ``other`` for a self-comparison.

    Each filter's vectors are split into tiles by core, so a dense filter's comparisons are spread across tasks.
    """
    with_core = entries.join(members.select("id", "core"), "id", "left").fillna(
        -1, "core"
    )
    tile_counts = checkpoint_step(
        with_core.groupBy("filter", "core").agg(
            ceil(F.count("*") / tile_size).alias("slices")
        )
    )
    core_pairs = tile_counts.join(
        tile_counts.toDF("filter", "other_core", "other_slices"), "filter"
    )
    core_pairs = checkpoint_step(
        core_pairs.filter("core > other_core OR core = -1 AND other_core = -1")
    )

    candidates = lookup_join(
        with_core,
        tile_counts.join(core_pairs, "filter", "left_semi"),
        ["filter", "core"],
        "inner",
    )
    tile_key = struct("filter", "core", pmod(xxhash64("id"), "slices").alias("slice"))
    tile_keys = candidates.groupBy("id").agg(collect_list(tile_key).alias("seats"))
    keyed_vectors = distinct.join(tile_keys, "id").selectExpr(
        "inline(seats)", "(id, copies, embedding, seats.filter) AS vector"
    )
    tiles = keyed_vectors.groupBy("filter", "core", "slice").agg(
        collect_list("vector").alias("tile")
    )
    replicated_tiles = (
        lookup_join(
            tiles.toDF("filter", "other_core", "other_slice", "other"),
            core_pairs,
            ["filter", "other_core"],
            "inner",
        )
        .withColumn("slice", expr("explode(sequence(0, slices - 1))"))
        .filter("core > other_core OR slice > other_slice")
    )
    cross_pairs = tiles.join(replicated_tiles, ["filter", "core", "slice"]).select(
        "filter", "tile", "other"
    )
    return union_all(
        [cross_pairs, tiles.filter("core = -1").select("filter", "tile")],
        fill_missing=True,
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], min_cosine: float, width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        link_counts = [np.empty((2, 0), np.int64)]
        links = [np.empty((2, 0), np.int64)]
        for filter_id, tile, other in zip(
            batch["filter"].to_pylist(), batch["tile"], batch["other"], strict=True
        ):
            ids, copies, vectors, filters = tile.values.flatten()
            other_ids, other_copies, other_vectors, other_filters = (
                other if other.is_valid else tile
            ).values.flatten()
            linked = (
                normalize_rows(to_padded_matrix(vectors, width))
                @ normalize_rows(to_padded_matrix(other_vectors, width)).T
                >= min_cosine
            )
            if not other.is_valid:
                linked = np.triu(linked, 1)
            if linked.any():
                linked &= ~_shares_earlier_filter(filter_id, filters, other_filters)
                ids, other_ids, (rows, columns) = (
                    ids.to_numpy(),
                    other_ids.to_numpy(),
                    np.nonzero(linked),
                )
                link_counts.append(np.stack([ids, linked @ other_copies.to_numpy()]))
                link_counts.append(np.stack([other_ids, copies.to_numpy() @ linked]))
                links.append(to_star_edges(np.stack([ids[rows], other_ids[columns]])))
        link_counts, (nodes, roots) = np.hstack(link_counts), to_star_edges(
            np.hstack(links)
        )
        ids, inverse = np.unique(link_counts[0], return_inverse=True)
        totals = np.bincount(inverse, link_counts[1], len(ids)).astype(np.int64)
        lower = ids.copy()
        lower[np.searchsorted(ids, nodes)] = roots
        yield pa.record_batch([ids, totals, lower], ["id", "links", "lower"]).filter(
            totals > 0
        )


def _shares_earlier_filter(
    filter_id: int, filters: pa.Array, other_filters: pa.Array
) -> np.ndarray:
    """Return a mask of the vector pairs from two tiles that share a filter with an id below ``filter_id``."""
    flattened = [flatten(lists) for lists in (filters, other_filters)]
    shared_ids = np.intersect1d(
        *(filter_ids[filter_ids < filter_id] for filter_ids, _ in flattened)
    )
    indicators = []
    for filter_ids, offsets in flattened:
        indicators.append(np.zeros((len(offsets) - 1, len(shared_ids)), np.float32))
        is_shared = np.isin(filter_ids, shared_ids)
        indicators[-1][
            expand_runs(np.diff(offsets))[0][is_shared],
            np.searchsorted(shared_ids, filter_ids[is_shared]),
        ] = 1
    return indicators[0] @ indicators[1].T > 0
