"""Substring deduplication: find and remove word sequences that occur earlier in the corpus.

Each shard builds an FM-index and matches document passages against it by backward search. Searching every shard for
every document would be quadratic, so passages are sharded by content. A window's *anchor* is its minimizer, the
smallest hash of its word n-grams, and a *passage* is a run of consecutive windows with the same anchor. Identical
windows have identical anchors, so a passage is searched only in its anchor's shard, and is skipped if the anchor occurs
once. Hashes are used only for partitioning; the index compares the actual words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, lit, pmod, struct, xxhash64

from matchlake.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    to_list_array,
    map_text_blocks,
    to_utf8_bytes,
)
from matchlake.llm.corpus import (
    group_into_balanced_partitions,
    checkpoint_step,
    compute_shard_count,
    select_texts,
)
from matchlake.llm.fm_index import FMIndex
from matchlake.llm.words import PIECE_BYTES, Part, Words, chain, iter_parts
from matchlake.operators.frames import empty_frame, union_all
from matchlake.operators.joins import lookup_join

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
PASSAGES_PER_SHARD = 16_384

_BUCKETS_PER_SHARD = 8
_SHARDS_PER_TASK = 8
_INTERVAL_SCHEMA = "doc_id long, start int, stop int"


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    passages_per_shard: int = PASSAGES_PER_SHARD,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same document;
    occurrences may overlap. Sequences are matched against the original input, without normalization.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal word spans,
    zero-based with exclusive ``stop``) and ``text`` (the remaining words joined by spaces).

    Null and empty texts have no words, and nothing is removed from texts shorter than ``window``. Rows with a null id
    are dropped, and the rest are deduplicated by id so that copies of a row do not match each other. Texts longer
    than ``piece_bytes`` are processed in overlapping chunks, which does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(documents)
    intervals = find_duplicate_intervals(texts, window, passages_per_shard, piece_bytes)
    doc_spans = intervals.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start:int,stop:int>>, text string"
    return map_text_blocks(
        texts.join(doc_spans, "doc_id", "left"),
        partial(_remove_spans, piece_bytes=piece_bytes),
        schema,
    )


def find_duplicate_intervals(
    texts: DataFrame, window: int, passages_per_shard: int, piece_bytes: int
) -> DataFrame:
    """Return (doc_id, start, stop) for word intervals made up of duplicate windows. Intervals may overlap.

    Frequent anchors are salted across several shards. The first occurrence of each window in those shards is then
    searched again, using the hash of the whole window as its anchor. Each pass reduces the number of copies of a
    window by a factor of thousands.
    """

    def map_parts(
        func: Callable[[pa.RecordBatch, Part], dict], overlap: int
    ) -> Callable:
        return lambda block: (
            func(block, part)
            for part in iter_parts(to_utf8_bytes(block["text"]), overlap, piece_bytes)
        )

    bucket_size = max(passages_per_shard // _BUCKETS_PER_SHARD, 2)
    split_passages = map_parts(partial(_split_by_anchor, window=window), window - 1)
    anchored = map_text_blocks(
        texts, split_passages, f"{_INTERVAL_SCHEMA}, anchor long, uses int"
    )
    bucketed = checkpoint_step(_assign_buckets(checkpoint_step(anchored), bucket_size))
    doc_spans = bucketed.groupBy("doc_id").agg(
        collect_list(struct("start", "stop", "lane", "split")).alias("spans")
    )
    schema = "doc_id long, start int, lane long, split boolean, text string"
    # Passages are shorter than two windows, so this overlap keeps each one entirely within the chunk where it ends.
    passages = map_text_blocks(
        texts.join(doc_spans, "doc_id"),
        map_parts(_extract_span_text, 2 * window),
        schema,
    )

    intervals = [empty_frame(texts.sparkSession, _INTERVAL_SCHEMA)]
    while num_passages := bucketed.count():
        num_shards = compute_shard_count(
            texts.sparkSession, num_passages, passages_per_shard
        )
        sharded_passages = passages.withColumn(
            "shard", pmod("lane", lit(num_shards)).cast("int")
        ).drop("lane")
        shards = group_into_balanced_partitions(
            sharded_passages, "shard", num_shards, _SHARDS_PER_TASK
        )
        results = checkpoint_step(
            shards.applyInArrow(
                lambda shard: _find_shard_duplicates(shard, window),
                f"{_INTERVAL_SCHEMA}, text string",
            )
        )
        intervals.append(results.filter("text IS NULL").drop("text"))
        unresolved = results.filter("text IS NOT NULL").selectExpr(
            "*", "xxhash64(text) AS anchor", "1 AS uses"
        )
        passages = bucketed = checkpoint_step(_assign_buckets(unresolved, bucket_size))
    return union_all(intervals)


def _assign_buckets(passages: DataFrame, bucket_size: int) -> DataFrame:
    """Keep passages with a repeated anchor and assign each to a size-bounded bucket (``lane``).

    ``split`` flags anchors that are salted across several buckets.
    """
    repeated_anchors = (
        passages.groupBy("anchor").agg(F.sum("uses").alias("count")).filter("count > 1")
    )
    num_buckets = ceil(col("count") / bucket_size)
    bucket = xxhash64("anchor", pmod(xxhash64("doc_id", "start"), num_buckets))
    candidates = lookup_join(passages, repeated_anchors, "anchor", "inner")
    return candidates.withColumns({"lane": bucket, "split": num_buckets > 1}).drop(
        "anchor", "uses", "count"
    )


def _split_by_anchor(block: pa.RecordBatch, part: Part, window: int) -> dict:
    """Split texts into passages and count anchor occurrences (``uses``) in each. Every window is in exactly one."""
    words = part.words
    ngram_hashes = word_hashes = words.hashes()
    ngram_size = min(ANCHOR_WORDS, window)
    for shift in range(1, ngram_size):
        ngram_hashes = chain(ngram_hashes[:-1], word_hashes[shift:])
    minimizers = ngram_hashes
    ngrams_per_window = window - ngram_size + 1
    for _ in range(1, ngrams_per_window):
        minimizers = np.minimum(minimizers[:-1], minimizers[1:])

    piece_indices, window_starts = expand_runs(np.maximum(words.counts - window + 1, 0))
    positions = words.bounds[piece_indices] + window_starts
    anchors = minimizers[positions]
    run_starts = np.flatnonzero((window_starts == 0) | (anchors != np.roll(anchors, 1)))
    # Cap the passage length, since repetitive text can have the same anchor throughout.
    first_windows = np.flatnonzero(
        expand_runs(np.diff(run_starts, append=len(window_starts)))[1]
        % ngrams_per_window
        == 0
    )
    window_counts = np.diff(first_windows, append=len(window_starts))
    passage_indices, offsets = expand_runs(window_counts + ngrams_per_window - 1)
    anchor_counts = np.bincount(
        passage_indices[
            ngram_hashes[positions[first_windows][passage_indices] + offsets]
            == anchors[first_windows][passage_indices]
        ]
    )
    starts = part.first[piece_indices[first_windows]] + window_starts[first_windows]
    return {
        **_build_interval_columns(
            block["doc_id"].take(part.texts[piece_indices[first_windows]]),
            starts,
            starts + window_counts + window - 1,
        ),
        "anchor": anchors[first_windows].view(np.int64),
        "uses": anchor_counts.astype(np.int32),
    }


def _extract_span_text(block: pa.RecordBatch, part: Part) -> dict:
    """Return one row for each span that ends in ``part``, including the span's text."""
    spans, piece_indices, starts, stops = _locate_spans(block, part)
    relative_stops = spans.field("stop").to_numpy() - part.first[piece_indices]
    ends_in_part = (part.lead_in[piece_indices] < relative_stops) & (
        relative_stops <= part.words.counts[piece_indices]
    )
    return {
        "doc_id": block["doc_id"].take(part.texts[piece_indices[ends_in_part]]),
        **{
            name: spans.field(name).filter(ends_in_part)
            for name in ("start", "lane", "split")
        },
        "text": pa.array(
            part.words.phrases(starts[ends_in_part], stops[ends_in_part]), pa.string()
        ),
    }


def _find_shard_duplicates(shard: pa.Table, window: int) -> pa.Table:
    """Return duplicate intervals (null ``text``) and windows that may occur earlier in another shard (``text`` set)."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    encoded = shard["text"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    words = Words(to_utf8_bytes(encoded.dictionary))
    _, first_indices, copy_counts = np.unique(
        codes, return_index=True, return_counts=True
    )
    first_starts = _first_starts(words, copy_counts, window)

    passage_indices, offsets = expand_runs(words.counts[codes] - window + 1)
    index_positions = words.bounds[codes][passage_indices] + offsets
    # Only a passage's first copy is indexed, so for later copies a match at the same position is an earlier occurrence.
    is_later_copy = first_indices[codes] < np.arange(len(codes))
    is_duplicate = (
        first_starts[index_positions] < index_positions + is_later_copy[passage_indices]
    )
    starts, stops = _find_runs(is_duplicate, offsets == 0)
    unresolved = np.flatnonzero(
        shard["split"].to_numpy()[passage_indices] & ~is_duplicate
    )

    output_indices = np.concatenate([starts, unresolved])
    lengths = np.concatenate([stops - starts, np.ones_like(unresolved)]) + window - 1
    doc_offsets = (
        shard["start"].to_numpy()[passage_indices[output_indices]]
        + offsets[output_indices]
    )
    window_texts = [None] * len(starts) + words.phrases(
        index_positions[unresolved], index_positions[unresolved] + window
    )
    intervals = _build_interval_columns(
        shard["doc_id"].take(passage_indices[output_indices]),
        doc_offsets,
        doc_offsets + lengths,
    )
    return pa.table(intervals | {"text": pa.array(window_texts, pa.string())})


def _first_starts(passages: Words, copy_counts: np.ndarray, window: int) -> np.ndarray:
    """Return the position where each word's window first occurs, or the total word count if it has no match.

    Each distinct passage is indexed and searched once, regardless of its copy count. A passage with a single copy
    must not match itself.
    """
    symbols = passages.encode()[0]
    index = FMIndex(symbols, passages.bounds, window)
    lengths, rows = index.matching_statistics(
        symbols, passages.bounds, least=np.where(copy_counts > 1, 1, 2)
    )
    first_starts = np.full(len(symbols), len(symbols))
    first_starts[lengths >= window] = index.first_start(rows[lengths >= window])
    return first_starts


def _remove_spans(block: pa.RecordBatch, piece_bytes: int) -> dict:
    """Remove the word ranges in the ``spans`` column from each text."""
    word_counts = np.zeros(len(block), np.int64)
    removal_masks = []
    kept_pieces = [[] for _ in range(len(block))]
    for part in iter_parts(to_utf8_bytes(block["text"]), 0, piece_bytes):
        words, (*_, starts, stops) = part.words, _locate_spans(block, part)
        deltas = np.bincount(starts, minlength=len(words.offsets)) - np.bincount(
            stops, minlength=len(words.offsets)
        )
        is_removed = np.cumsum(deltas[:-1]) > 0
        word_bytes = np.diff(words.offsets)
        data = words.data[np.repeat(~is_removed, word_bytes)].tobytes()
        for text_index, (start, stop) in zip(
            part.texts,
            pairwise(sizes_to_offsets(word_bytes * ~is_removed)[words.bounds]),
        ):
            kept_pieces[text_index].append(data[start:stop])
        word_counts[part.texts] += words.counts
        removal_masks.append(is_removed)

    is_removed = np.concatenate(removal_masks)
    bounds = sizes_to_offsets(word_counts)
    is_text_start = np.zeros(len(is_removed) + 1, bool)
    is_text_start[bounds] = True
    starts, stops = _find_runs(is_removed, is_text_start[:-1])
    text_index = bounds.searchsorted(starts, "right") - 1
    spans = [
        (endpoints - bounds[text_index]).astype(np.int32)
        for endpoints in (starts, stops)
    ]
    return {
        "doc_id": block["doc_id"],
        "n_words": word_counts,
        "n_removed": np.bincount(text_index, stops - starts, len(block)).astype(
            np.int64
        ),
        "removed": to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "stop"]),
            starts.searchsorted(bounds),
        ),
        "text": pa.array(
            [b"".join(pieces)[:-1] for pieces in kept_pieces], pa.string()
        ),
    }


def _locate_spans(
    block: pa.RecordBatch, part: Part
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``spans`` of the texts in ``part``, with each span's piece index and word range within the part."""
    doc_spans = block["spans"].slice(part.texts[0], len(part.texts))
    piece_indices = expand_runs(doc_spans.value_lengths().fill_null(0).to_numpy())[0]
    spans = doc_spans.flatten()
    endpoints = (
        spans.field(name).to_numpy() - part.first[piece_indices]
        for name in ("start", "stop")
    )
    starts, stops = (
        part.words.bounds[piece_indices]
        + endpoint.clip(0, part.words.counts[piece_indices])
        for endpoint in endpoints
    )
    return spans, piece_indices, starts, stops


def _find_runs(mask: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of True runs in ``mask``, splitting before each position set in ``breaks``."""
    continues_run = mask & np.roll(mask, 1) & ~breaks
    return (
        np.flatnonzero(mask & ~continues_run),
        np.flatnonzero(mask & ~np.roll(continues_run, -1)) + 1,
    )


def _build_interval_columns(
    doc_ids: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> dict:
    return {
        "doc_id": doc_ids,
        "start": starts.astype(np.int32),
        "stop": stops.astype(np.int32),
    }
