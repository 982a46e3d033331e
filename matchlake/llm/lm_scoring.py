"""Document scoring with an unpruned n-gram language model trained on the corpus itself.

The model is as large as the corpus, so no single task holds it. Documents are tokenized once and stored in blocks.
Each block emits its distinct n-grams with their local training counts and receives their corpus-wide totals. It then
builds and traverses the part of the backoff automaton that is reachable from its texts. N-grams are identified by
64-bit hashes.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from matchlake.llm.arrays import (
    sizes_to_offsets,
    expand_runs,
    to_list_array,
    map_text_blocks,
    to_utf8_bytes,
)
from matchlake.llm.automaton import BackoffAutomaton, NGrams
from matchlake.llm.corpus import (
    group_into_balanced_partitions,
    checkpoint_step,
    compute_shard_count,
    select_texts,
)
from matchlake.llm.corpus_counts import (
    FAN_IN,
    GROUPS_PER_TASK,
    REQUEST_SCHEMA,
    AggregationLevel,
    resolve_count_requests,
    compress_counts,
    decompressed,
    plan_aggregation_levels,
)
from matchlake.llm.words import LOWER_CASE, chain, iter_parts
from matchlake.operators.frames import union_all
from matchlake.operators.ids import number_rows
from matchlake.operators.joins import broadcast_if_small

ORDER = 3
PRIOR = 1000.0
BLOCK_BYTES = 2 * 1024 * 1024
NGRAMS_PER_SHARD = 1_000_000

_PSEUDOCOUNT = 0.5
# Hash of the end-of-text token.
_END_TOKEN = np.iinfo(np.uint64).max
_BLOCK_SCHEMA = """
    doc_ids array<long>, trained array<boolean>, sizes array<long>, starts array<long>, stops array<long>,
    symbols binary, alphabet binary, tokens long, train_tokens long
"""
_SCORE_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    documents: DataFrame,
    train_on: Column,
    order: int = ORDER,
    prior: float = PRIOR,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score all documents with an n-gram model of the given ``order``, trained on those where ``train_on`` is true.

    A text is tokenized into words, with A-Z lowercased, followed by one end token. Returns doc_id, ``trained``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N, the total training tokens), and two log10
    probabilities of the text: ``score`` under the full model and ``base_score`` under the unigram model, which assigns
    (c + 0.5) / (N + 0.5 * (V + 1)) to a token with count c in a vocabulary of size V. A context seen ``prior`` times
    has the same interpolation weight as its backoff context.

    A null or empty text has only the end token. With no training documents, every score is 0. Rows with a null id
    are dropped, and the rest are deduplicated by id. Very long texts are split across blocks. The result depends on
    neither the block size nor ``fan_in``, the number of blocks whose counts are aggregated at once.
    """
    if order < 1 or prior <= 0:
        raise ValueError("the order and the prior must be positive")
    texts = select_texts(documents, coalesce(train_on, lit(False)).alias("trained"))
    packed = map_text_blocks(
        texts,
        partial(_pack_blocks, order=order, max_bytes=2 * block_bytes),
        _BLOCK_SCHEMA,
        block_bytes,
    )
    checkpointed = checkpoint_step(
        packed.withColumn("place", monotonically_increasing_id())
    )
    block_ids = number_rows(
        checkpointed.select("place"), ["place"], "block", after=-1
    ).selectExpr("place", "int(block) block")
    blocks = checkpointed.join(broadcast_if_small(block_ids), "place")
    agg_exprs = ("count(*)", "zeroifnull(sum(tokens))", "zeroifnull(sum(train_tokens))")
    block_count, total_tokens, train_tokens = checkpointed.selectExpr(
        *agg_exprs
    ).first()

    routes = [
        *plan_aggregation_levels(
            block_count,
            compute_shard_count(documents.sparkSession, total_tokens, NGRAMS_PER_SHARD),
            fan_in,
        )
    ]
    counts = [
        _lookup_corpus_counts(blocks, length, routes) for length in range(1, order + 1)
    ]
    vocab_size = counts[0].selectExpr("zeroifnull(sum(known))").first()[0]
    score_fn = partial(
        _score_block,
        order=order,
        prior=prior,
        route=routes[0],
        total=train_tokens,
        vocabulary=vocab_size,
    )
    grouped_blocks, grouped_counts = (
        group_into_balanced_partitions(df, "block", block_count, GROUPS_PER_TASK)
        for df in (blocks, union_all(counts).drop("known"))
    )
    segment_scores = grouped_blocks.cogroup(grouped_counts).applyInArrow(
        lambda block, answers: score_fn(block, answers), _SCORE_SCHEMA
    )
    return segment_scores.groupBy("doc_id", "trained").agg(
        *(F.sum(name).alias(name) for name in ("n_tokens", "n_known")),
        lit(train_tokens).cast("long").alias("train_tokens"),
        *(F.sum(name).alias(name) for name in ("base_score", "score")),
    )


def _lookup_corpus_counts(
    blocks: DataFrame, length: int, routes: list[AggregationLevel]
) -> DataFrame:
    """Look up the corpus-wide counts of each block's n-grams of the given ``length``, keyed by ``block``."""
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, length=length, route=routes[0]), REQUEST_SCHEMA
    )
    return (
        resolve_count_requests(requests, routes)
        .withColumnRenamed("sender", "block")
        .withColumn("length", lit(length))
    )


def _pack_blocks(rows: pa.RecordBatch, order: int, max_bytes: int) -> Iterator[dict]:
    """Yield one row per block, with one token segment per text. Very long texts span several blocks.

    Tokens are dictionary-encoded: ``symbols`` indexes the distinct hashes in ``alphabet``. Only a segment's tokens in
    [``starts``, ``stops``) are counted. Earlier ones are context, and the end token counts in a text's last segment.
    """
    parts = iter_parts(to_utf8_bytes(rows["text"]), order - 1, max_bytes, LOWER_CASE)
    for part, next_part in itertools.pairwise(itertools.chain(parts, [None])):
        stops = part.words.counts + (
            part.texts != (next_part.texts[0] if next_part else -1)
        )
        token_counts = stops - part.lead_in
        trained = rows["trained"].take(part.texts)
        segments = {
            "doc_ids": rows["doc_id"].take(part.texts),
            "trained": trained,
            "sizes": part.words.counts + 1,
        }
        segments |= {"starts": part.lead_in, "stops": stops}
        symbols, alphabet = pd.factorize(
            np.insert(part.words.hashes(), part.words.bounds[1:], _END_TOKEN)
        )
        yield {
            **{
                name: to_list_array(values, sizes_to_offsets([len(values)]))
                for name, values in segments.items()
            },
            "symbols": [compress_counts(symbols)],
            "alphabet": [alphabet.tobytes()],
            "tokens": [token_counts.sum()],
            "train_tokens": [token_counts[np.asarray(trained)].sum()],
        }


class _TokenBlock:
    """The block in a table's first row, decoded into flat ``symbols``. The ``own`` mask marks the tokens to count."""

    def __init__(self, block: pa.Table | pa.RecordBatch):
        self.symbols = decompressed(block["symbols"][0].as_py())
        self.sizes = block["sizes"][0].values.to_numpy()
        self.text, self._place = expand_runs(self.sizes)
        self._alphabet = np.frombuffer(block["alphabet"][0].as_py(), np.uint64)
        starts, stops = (
            np.repeat(block[name][0].values.to_numpy(), self.sizes)
            for name in ("starts", "stops")
        )
        self.own = (starts <= self._place) & (self._place < stops)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes, and each occurrence's index into them and end position.

        An end token also precedes each text, and no n-gram extends further back than that token.
        """
        ends = np.flatnonzero(self._place >= length - 2)
        if length == 1:
            return self._alphabet, self.symbols, ends
        hashes = token_hashes = self._alphabet[self.symbols]
        for _ in range(1, length):
            hashes = chain(np.roll(hashes, 1), token_hashes)
        ngram_ids, distinct_hashes = pd.factorize(hashes[ends], size_hint=len(ends))
        return distinct_hashes, ngram_ids, ends


def _build_count_requests(
    batches: Iterable[pa.RecordBatch], length: int, route: AggregationLevel
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, (block_id, trained) in enumerate(
            zip(batch["block"].to_pylist(), batch["trained"])
        ):
            tokens = _TokenBlock(batch.slice(row_index))
            hashes, ngram_ids, ends = tokens.ngrams(length)
            train_mask = np.asarray(trained.values)[tokens.text] & tokens.own
            counts = np.bincount(ngram_ids[train_mask[ends]], minlength=len(hashes))
            yield from route.questions(block_id, hashes, counts).to_batches()


def _score_block(
    block: pa.Table,
    answers: pa.Table,
    order: int,
    prior: float,
    route: AggregationLevel,
    total: int,
    vocabulary: int,
) -> pa.Table:
    tokens = _TokenBlock(block)
    symbols = tokens.symbols
    levels = [*_levels(tokens, answers, order, route)]
    unigram_probs = (levels[0].counts + _PSEUDOCOUNT) / (
        total + _PSEUDOCOUNT * (vocabulary + 1)
    )
    automaton = BackoffAutomaton(levels, unigram_probs, symbols[-1], prior)
    per_token = {
        "n_tokens": 1,
        "n_known": levels[0].counts[symbols] > 0,
        "base_score": np.log10(unigram_probs)[symbols],
        "score": automaton.traverse(symbols),
    }
    starts = sizes_to_offsets(tokens.sizes)[:-1]
    sums = {
        name: np.add.reduceat(values * tokens.own, starts)
        for name, values in per_token.items()
    }
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained": block["trained"][0].values,
            **sums,
        }
    )


def _levels(
    tokens: _TokenBlock, answers: pa.Table, order: int, route: AggregationLevel
) -> Iterator[NGrams]:
    """Yield a block's n-grams and their corpus-wide counts for each length up to ``order``."""
    lower_order_ids = np.zeros_like(tokens.symbols)
    for length in range(1, order + 1):
        hashes, ngram_ids, ends = tokens.ngrams(length)
        totals = route.totals(
            hashes, answers.filter(answers["length"].to_numpy() == length)
        )
        ngram_ends = np.empty(len(hashes), np.int64)
        ngram_ends[ngram_ids] = ends
        yield NGrams(
            totals,
            tokens.symbols[ngram_ends],
            lower_order_ids[ngram_ends - 1],
            lower_order_ids[ngram_ends],
        )
        lower_order_ids = np.zeros_like(lower_order_ids)
        lower_order_ids[ends] = ngram_ids
