"""Count tokens without materializing token ids, tokenizing each distinct pre-token in the corpus only once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, log2, octet_length

from matchlake.llm.arrays import map_text_blocks, to_utf8_bytes
from matchlake.llm.corpus import checkpoint_step, select_texts
from matchlake.llm.tokenizer_files import load_tokenization
from matchlake.llm.words import PIECE_BYTES, iter_pieces
from matchlake.operators.frames import union_all
from matchlake.operators.joins import MAX_BROADCAST_BYTES, lookup_join

_ENTRY_BYTES = 48


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) using a local JSON, ``.tiktoken`` or SentencePiece ``tokenizer_file``.

    Texts are not truncated or padded, and no special tokens are added. A special token that appears in a text
    follows the tokenizer library: it is one token for a JSON file and ordinary text for the other formats. Null
    and empty texts have zero bytes and tokens. Rows with a null id are dropped, and the rest are deduplicated by
    id. Byte-level tokenizers process texts longer than ``piece_bytes`` in chunks, which does not affect the result.

    Token counts for the most frequent pre-tokens, up to ``broadcast_bytes``, are broadcast. This keeps hot keys
    out of the shuffle join that looks up the counts for the remaining pre-tokens.
    """
    pre_tokenize, count_pieces, border = load_tokenization(tokenizer_file)
    split = partial(
        _iter_pre_tokens, split=pre_tokenize, border=border, piece_bytes=piece_bytes
    )
    texts = select_texts(documents)

    block_counts = map_text_blocks(
        texts, partial(_block_frequencies, split), "pre_token string, frequency long"
    )
    corpus_counts = block_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    vocabulary = checkpoint_step(
        corpus_counts.mapInArrow(
            partial(_add_piece_counts, count_pieces),
            "pre_token string, frequency long, pieces long",
        )
    )

    schema = "doc_id long, pre_token string, frequency long"
    frequencies = map_text_blocks(texts, partial(_document_frequencies, split), schema)
    joined = frequencies.join(
        broadcast(_select_most_frequent(vocabulary, broadcast_bytes)),
        "pre_token",
        "left",
    )
    # Sum each document's frequent pre-tokens into one token count; rare ones keep their frequency for the next join.
    subtotals = checkpoint_step(
        joined.groupBy(
            "doc_id", expr("if(pieces IS NULL, pre_token, NULL) AS rare")
        ).agg(expr("sum(frequency * coalesce(pieces, 1)) AS amount"))
    )
    rare = lookup_join(
        subtotals.filter("rare IS NOT NULL"),
        vocabulary.drop("frequency"),
        {"rare": "pre_token"},
    )
    partial_counts = [
        texts.selectExpr("doc_id", "octet_length(text) AS n_bytes", "0 AS n_tokens"),
        subtotals.filter("rare IS NULL").selectExpr("doc_id", "amount AS n_tokens"),
        rare.selectExpr("doc_id", "amount * pieces AS n_tokens"),
    ]
    totals = (F.sum(name).alias(name) for name in ("n_bytes", "n_tokens"))
    return union_all(partial_counts, fill_missing=True).groupBy("doc_id").agg(*totals)


def _select_most_frequent(vocabulary: DataFrame, max_bytes: int) -> DataFrame:
    """Return (pre_token, pieces) for the top frequency bands that fit in ``max_bytes``. There are at most 252 bands."""
    banded = vocabulary.withColumn("band", floor(4 * log2("frequency")))
    sizes = (
        banded.groupBy("band")
        .agg(F.sum(octet_length("pre_token") + _ENTRY_BYTES))
        .collect()
    )
    top_bands = [
        band
        for band, _ in sizes
        if sum(size for other_band, size in sizes if other_band >= band) <= max_bytes
    ]
    return banded.filter(col("band").isin(top_bands)).select("pre_token", "pieces")


def _iter_pre_tokens(
    texts: pa.Array, split: Callable, border: re.Pattern, piece_bytes: int
) -> Iterator[tuple]:
    """Apply ``split`` to chunks of about ``piece_bytes``, yielding (text indices, pre-tokens) for each."""
    for text_indices, pieces in iter_pieces(
        to_utf8_bytes(texts), None, piece_bytes, border
    ):
        piece_indices, tokens = split(pa.array(pieces, pa.string()))
        yield text_indices[piece_indices], tokens


def _block_frequencies(split: Callable, block: pa.RecordBatch) -> Iterator[dict]:
    for _, tokens in split(block["text"]):
        yield {
            "pre_token": tokens.dictionary.cast(pa.string()),
            "frequency": np.bincount(tokens.indices.to_numpy()),
        }


def _document_frequencies(split: Callable, block: pa.RecordBatch) -> Iterator[dict]:
    for text_indices, tokens in split(block["text"]):
        packed_keys, frequency = np.unique(
            text_indices << 32 | tokens.indices.to_numpy(), return_counts=True
        )
        yield {
            "doc_id": block["doc_id"].take(packed_keys >> 32),
            "pre_token": tokens.dictionary.cast(pa.string()).take(
                packed_keys & 0xFFFFFFFF
            ),
            "frequency": frequency,
        }


def _add_piece_counts(
    count_pieces: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece_counts = [count_pieces(token) for token in batch["pre_token"].to_pylist()]
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))
