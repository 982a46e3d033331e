"""Exact BM25 search over an index of K^2-treaps.

Each block of documents is indexed as one shard in the task that reads it, so postings are never shuffled and frequent
terms cause no key skew. A shard consists of a sorted term dictionary and a treap over its term-document matrix. The
matrix stores impacts, the document-dependent part of BM25. IDF weights are applied at query time, using document
frequencies from all shards.

A term is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, log

from matchlake.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    to_list_array,
    map_text_blocks,
    to_utf8_bytes,
)
from matchlake.llm.corpus import checkpoint_step, deduplicate_by_key, select_texts
from matchlake.llm.k2_treap import K2Treap, TopKResults
from matchlake.llm.words import Words, iter_pieces
from matchlake.operators.frames import empty_frame, union_all
from matchlake.operators.ids import number_rows
from matchlake.operators.joins import lookup_join, prefilter
from matchlake.operators.windows import top_per_group, with_running_total

TOP_K = 50
SHARD_BYTES = 6 * 1024 * 1024
ITEM_BLOCK_BYTES = 4 * 1024 * 1024

_SHARD_SCHEMA = (
    "terms array<binary>, frequencies array<int>, doc_ids array<long>, treap binary"
)
_RESULT_SCHEMA = "item long, doc_id long, score long"
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_TERMS_PER_BATCH = 1000
_BYTES_PER_TERM = 24


class Bm25(NamedTuple):
    """Fixed-point BM25, for reproducible scores and ties. ``k1`` is scaled by 10 and ``b`` by 100."""

    k1: int = 20
    b: int = 50

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute impact scores from term frequencies and document length norms, scaled by 10^6."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1 * norms)

    def norm(self, length: int, num_docs: int, total_terms: int) -> int:
        """Compute a document's length normalization factor relative to the average length, scaled by 100."""
        return 100 - self.b + self.b * length * num_docs // total_terms


DEFAULT_SCORING = Bm25()


def build_index(
    documents: DataFrame,
    scoring: Bm25 = DEFAULT_SCORING,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Build index shards covering every term of every document. They can be stored and reused across searches.

    Null texts have no terms, and documents without terms are excluded from results and corpus statistics. Rows with a
    null id are dropped, and the rest are deduplicated by id. Very long texts are processed in chunks.
    """
    texts = select_texts(documents)
    stats = (
        map_text_blocks(texts, _compute_block_stats, "documents long, terms long")
        .groupBy()
        .sum()
        .first()
    )
    return map_text_blocks(
        texts,
        partial(_build_shard, scoring=scoring, sizes=tuple(stats)),
        _SHARD_SCHEMA,
        shard_bytes,
    )


def search(
    index: DataFrame,
    items: DataFrame,
    k: int = TOP_K,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Return (item_id, rank, doc_id, score) for the top ``k`` documents per (item_id, text) query.

    Ties are broken by ascending doc_id, and repeated query terms count once. Only positive scores are returned, so an
    item with null text or only unknown terms has no results. Items with a null id are dropped, and the rest are
    deduplicated by id.

    Items are split into blocks of ``block_bytes`` plus at most one item, and the blocks are broadcast one at a time.
    Each task retains its top-k results across shards, so the threshold for pruning document ranges keeps rising.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    items = number_rows(
        deduplicate_by_key(items.select("item_id", "text"), "item_id"),
        ["item_id"],
        "item",
    )
    texts = items.selectExpr("item", "coalesce(string(text), '') AS text")
    query_terms = checkpoint_step(
        _with_idf_weights(
            checkpoint_step(
                map_text_blocks(texts, _extract_item_terms, "item long, term binary")
            ),
            index,
        )
    )

    sizes = query_terms.groupBy("item").agg(
        F.sum(F.length("term") + _BYTES_PER_TERM).alias("size"), lit(0).alias("all")
    )
    end_offsets = with_running_total(sizes, ["all"], ["item"], col("size"), "end")
    blocks = checkpoint_step(
        end_offsets.selectExpr("item", f"(end - size) div {block_bytes} AS block")
    )
    results = [empty_frame(index.sparkSession, f"{_RESULT_SCHEMA}, place int")]
    for (block_id,) in blocks.select("block").distinct().collect():
        terms = (
            query_terms.join(
                blocks.filter(col("block") == block_id), "item", "left_semi"
            )
            .toArrow()
            .sort_by("item")
        )
        broadcast_terms = index.sparkSession.sparkContext.broadcast(terms)
        scored = index.drop("frequencies").mapInArrow(
            partial(_search_shards, block=broadcast_terms, k=k), _RESULT_SCHEMA
        )
        results.append(
            checkpoint_step(
                top_per_group(scored, ["item"], [desc("score"), "doc_id"], k)
            )
        )
        broadcast_terms.destroy()
    return (
        union_all(results)
        .join(items, "item")
        .select("item_id", col("place").alias("rank"), "doc_id", "score")
    )


def _with_idf_weights(query_terms: DataFrame, index: DataFrame) -> DataFrame:
    """Add an IDF ``weight``, scaled by 1000, to (item, term) rows. Drop unindexed and zero-weight terms."""
    num_docs = index.selectExpr("zeroifnull(sum(size(doc_ids)))").first()[0]
    doc_freqs = index.selectExpr(
        "inline(arrays_zip(terms, frequencies)) AS (term, frequency)"
    )
    idf = floor(1000 * log((2 * num_docs + 2) / (2 * F.sum("frequency") + 1))).alias(
        "weight"
    )
    weights = prefilter(query_terms.select("term"))(doc_freqs).groupBy("term").agg(idf)
    return lookup_join(query_terms, weights, "term", "inner").filter("weight > 0")


def _compute_block_stats(block: pa.RecordBatch) -> dict:
    lengths = np.zeros(len(block), np.int64)
    for text_indices, pieces in iter_pieces(
        to_utf8_bytes(block["text"]), _TERM_TRANSLATION_TABLE
    ):
        np.add.at(lengths, text_indices, Words(pieces).counts)
    return {"documents": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and the term index, text index and term frequency of each posting."""
    dictionaries = []
    pairs = []
    counts = []
    term_offset = 0
    for text_indices, pieces in iter_pieces(
        to_utf8_bytes(texts), _TERM_TRANSLATION_TABLE, 2 * SHARD_BYTES
    ):
        words = Words(pieces)
        term_ids, data, offsets = words.encode()
        postings = np.unique(
            term_ids.astype(np.int64) + term_offset << 32
            | np.repeat(text_indices, words.counts),
            return_counts=True,
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        dictionaries.append(
            pc.binary_slice(
                pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers),
                0,
                -1,
            )
        )
        pairs.append(postings[0])
        counts.append(postings[1])
        term_offset += len(offsets) - 1
    terms = pa.concat_arrays(dictionaries)
    pairs = np.concatenate(pairs)
    counts = np.concatenate(counts)
    term_ranks = pc.rank(terms, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    pairs = term_ranks[pairs >> 32] << 32 | pairs & 0xFFFFFFFF
    if len(dictionaries) > 1:
        pairs, inverse = np.unique(pairs, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
    vocabulary = terms.take(np.unique(term_ranks, return_index=True)[1]).cast(
        pa.binary()
    )
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_shard(block: pa.RecordBatch, scoring: Bm25, sizes: tuple[int, int]) -> dict:
    terms, rows, text_indices, term_freqs = _build_postings(block["text"])
    lengths = np.bincount(text_indices, term_freqs, len(block)).astype(np.int64)
    columns = (np.cumsum(lengths > 0) - 1)[text_indices]
    norms = np.array(
        [scoring.norm(length, *sizes) for length in lengths[lengths > 0].tolist()],
        np.int64,
    )
    treaps = (
        [K2Treap.encode(rows, columns, scoring.impacts(term_freqs, norms[columns]))]
        if len(rows)
        else []
    )
    array_columns = {
        "terms": terms,
        "frequencies": np.bincount(rows).astype(np.int32),
        "doc_ids": block["doc_id"].filter(lengths > 0),
    }
    shard = {
        name: to_list_array(values, sizes_to_offsets([len(values)] * len(treaps)))
        for name, values in array_columns.items()
    }
    return shard | {"treap": pa.array(treaps, pa.binary())}


def _extract_item_terms(block: pa.RecordBatch) -> dict:
    terms, term_indices, text_indices, _ = _build_postings(block["text"])
    return {"item": block["item"].take(text_indices), "term": terms.take(term_indices)}


def _search_shards(
    batches: Iterable[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top ``k`` documents across the shards. ``block`` holds (item, term, weight) sorted by item."""
    items, query_indices, query_sizes = np.unique(
        block.value["item"].to_numpy(), return_inverse=True, return_counts=True
    )
    terms = block.value["term"].combine_chunks().dictionary_encode()
    weights = block.value["weight"].to_numpy()
    top_k = TopKResults(len(items), k)
    # Batch the queries, without splitting any, to keep the treap traversal frontier small.
    query_batch_ids = (sizes_to_offsets(query_sizes)[:-1] // _TERMS_PER_BATCH)[
        query_indices
    ]
    for batch in batches:
        for dictionary, doc_ids, encoded in zip(
            batch["terms"], batch["doc_ids"], batch["treap"], strict=True
        ):
            treap = K2Treap(encoded.as_py())
            rows = _lookup_term_indices(terms.dictionary, dictionary.values)[
                terms.indices
            ]
            for query_batch_id in np.unique(query_batch_ids[rows >= 0]):
                mask = (query_batch_ids == query_batch_id) & (rows >= 0)
                treap.search(
                    query_indices[mask],
                    rows[mask],
                    weights[mask],
                    doc_ids.values.to_numpy(),
                    top_k,
                )
    is_hit = top_k.scores > 0
    columns = [
        items[expand_runs(is_hit.sum(axis=1))[0]],
        top_k.ids[is_hit],
        top_k.scores[is_hit],
    ]
    yield pa.record_batch(columns, ["item", "doc_id", "score"])


def _lookup_term_indices(query_terms: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return each distinct query term's dictionary index, or -1 if absent. Only the small query side is hashed."""
    indices = np.full(len(query_terms) + 1, -1)
    indices[
        pc.index_in(dictionary, query_terms).fill_null(len(query_terms)).to_numpy()
    ] = np.arange(len(dictionary))
    return indices[:-1]
