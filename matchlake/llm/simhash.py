"""Near-duplicate detection by exact, tiled comparison of SimHash fingerprints.

A tile holds fingerprints with the same popcount. The Hamming distance between two fingerprints is at least the
difference of their popcounts, so tiles whose popcounts differ by more than the radius are never paired.

Popcount pruning alone still leaves a constant fraction of all pairs. To keep the work proportional to corpus size,
tiles are built within hash buckets that introduce no false negatives: if the bits are split into ``radius + k``
blocks, two fingerprints within the radius match on at least ``k`` blocks. Each combination of ``k`` blocks defines one
hash table over all fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from matchlake.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    map_text_blocks,
    to_star_edges,
    to_utf8_bytes,
)
from matchlake.llm.corpus import checkpoint_step, select_texts, exclude_documents
from matchlake.llm.words import LOWER_CASE, PIECE_BYTES, iter_parts
from matchlake.operators.graph import connected_components
from matchlake.operators.joins import broadcast_if_small, lookup_join

SHINGLE_WORDS = 4
RADIUS = 4
TILE_SIZE = 1024

_FINGERPRINT_BITS = 64
_TILES_PER_BUCKET = 6
_MAX_HASH_TABLES = 128


def compute_fingerprints(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Return (doc_id, fingerprint), with each bit set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams with A-Z lowercased, and every occurrence counts. A text shorter than
    ``shingle_words`` is a single shingle. A text that is null or has no words has fingerprint 0. Very long texts are
    processed in overlapping chunks of about ``piece_bytes``, which does not affect the result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_fn = partial(
        _compute_fingerprints, shingle_words=shingle_words, piece_bytes=piece_bytes
    )
    return map_text_blocks(
        select_texts(documents), fingerprint_fn, "doc_id long, fingerprint long"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), labelling each connected component with its smallest doc_id.

    Documents are connected if their fingerprints are within Hamming distance ``radius``. Null and empty texts are
    matched like any others. Rows with a null id are dropped, and the rest are deduplicated by id. Fingerprints are
    deduplicated before comparison, so identical ones add no comparisons.
    """
    fingerprints = checkpoint_step(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = checkpoint_step(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, radius, tile_size)
    )
    groups = distinct_fingerprints.join(components, "id", "left").selectExpr(
        "fingerprint", "coalesce(component, id) AS component_id"
    )
    return lookup_join(fingerprints, groups, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    return exclude_documents(
        documents,
        find_near_duplicate_groups(documents, shingle_words, radius).filter(
            "doc_id <> component_id"
        ),
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges between (id, fingerprint) rows that give the same components as all pairs within ``radius``."""
    tile_pairs = generate_tile_pairs(distinct_fingerprints, radius, tile_size)
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "id long, lower long"
    )


def generate_tile_pairs(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return candidate (tile, other) pairs. Skewed buckets are split into more tiles, which are spread across tasks."""
    if not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(f"the radius must lie between 0 and {_FINGERPRINT_BITS - 1}")
    buckets = _buckets(
        distinct_fingerprints.count(), radius, _TILES_PER_BUCKET * tile_size
    )
    bucketed = distinct_fingerprints.withColumn(
        "ones", bit_count("fingerprint")
    ).withColumn("bucket", explode(buckets))
    tile_counts = bucketed.groupBy("bucket", "ones").agg(
        ceil(F.count("*") / tile_size).alias("slices")
    )
    tile_counts = broadcast_if_small(checkpoint_step(tile_counts))
    tiles = (
        lookup_join(bucketed, tile_counts, ["bucket", "ones"], "inner")
        .groupBy("bucket", "ones", pmod(xxhash64("id"), "slices").alias("slice"))
        .agg(collect_list(struct("id", "fingerprint")).alias("tile"))
    )
    popcount_probes = tiles.selectExpr(
        "bucket",
        "tile AS other",
        "(ones, slice) AS home",
        f"explode(sequence(ones, ones + {radius})) AS ones",
    )
    tile_probes = (
        lookup_join(popcount_probes, tile_counts, ["bucket", "ones"], "inner")
        .withColumn("slice", expr("explode(sequence(0, slices - 1))"))
        .filter("home <= (ones, slice)")
    )
    return tiles.join(tile_probes, ["bucket", "ones", "slice"]).select("tile", "other")


def _buckets(count: int, radius: int, bucket_size: int) -> Column:
    """Return an array of a fingerprint's bucket ids, one per hash table.

    Each bucket holds about ``bucket_size`` of the ``count`` fingerprints. Any two within ``radius`` share a bucket.
    """
    num_buckets = math.ceil(count / bucket_size)
    blocks_per_key = 0
    while (
        2 ** (blocks_per_key * (_FINGERPRINT_BITS // max(radius + blocks_per_key, 1)))
        < num_buckets
    ):
        if math.comb(radius + blocks_per_key + 1, radius) > _MAX_HASH_TABLES:
            break
        blocks_per_key += 1
    num_blocks = radius + blocks_per_key
    blocks = [
        sum(1 << bit for bit in range(first, _FINGERPRINT_BITS, num_blocks))
        for first in range(num_blocks)
    ]
    masks = (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_key)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    keys = (
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(max(num_buckets, 1)))
        for mask in masks
    )
    return array(
        *(key + table_index * num_buckets for table_index, key in enumerate(keys))
    )


def _compute_fingerprints(
    block: pa.RecordBatch, shingle_words: int, piece_bytes: int
) -> dict:
    votes = np.zeros((_FINGERPRINT_BITS, len(block)), np.int64)
    parts = iter_parts(
        to_utf8_bytes(block["text"]), shingle_words - 1, piece_bytes, LOWER_CASE
    )
    for part, next_part in pairwise(chain(parts, [None])):
        words = part.words
        width = np.minimum(part.words.counts, shingle_words)
        is_full_text = (part.first == 0) & (
            part.texts != (next_part.texts[0] if next_part else -1)
        )
        shingle_counts = (
            words.counts
            - width
            + ((width == shingle_words) | is_full_text & (width > 0))
        )
        piece_indices, positions = expand_runs(shingle_counts)
        starts = words.bounds[piece_indices] + positions
        hashes = words.phrase_hashes(starts, starts + width[piece_indices]).view(
            np.int64
        )

        nonempty = np.flatnonzero(shingle_counts)
        offsets = sizes_to_offsets(shingle_counts)[nonempty]
        for bit, bit_votes in enumerate(votes):
            bit_votes[part.texts[nonempty]] += (
                2 * np.add.reduceat(hashes >> bit & 1, offsets)
                - shingle_counts[nonempty]
            )
    fingerprint = np.bitwise_or.reduce(
        (votes > 0).astype(np.int64) << np.arange(_FINGERPRINT_BITS)[:, None]
    )
    return {"doc_id": block["doc_id"], "fingerprint": fingerprint}


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile, other in zip(batch["tile"], batch["other"]):
            ids, fingerprints = (field.to_numpy() for field in tile.values.flatten())
            other_ids, other_fingerprints = (
                field.to_numpy() for field in other.values.flatten()
            )
            within_radius = (
                np.bitwise_count(
                    (fingerprints[:, None] ^ other_fingerprints).view(np.uint64)
                )
                <= radius
            )
            rows, columns = np.divmod(np.flatnonzero(within_radius), len(other_ids))
            edges.append(to_star_edges(np.stack([ids[rows], other_ids[columns]])))
        yield pa.record_batch(
            list(to_star_edges(np.concatenate(edges, axis=1))), ["id", "lower"]
        )
