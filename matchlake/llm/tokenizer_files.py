"""Load tokenizer files as two separate steps: pre-tokenization, and counting the subword pieces of a pre-token."""

from __future__ import annotations

import json
import re
from base64 import b64decode
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from matchlake.llm.pre_tokens import (
    PreTokenizer,
    added_token_pattern,
    is_plain_byte_level,
)

# SentencePiece represents a space as "▁".
_MARKED_WORD = re.compile("▁+[^▁]*")
_INNER_MARK = re.compile("[^▁]▁")
# Pre-tokens are never empty, so the empty string is a safe sentinel for any added token.
_ADDED_TOKEN = ""
_END_OF_WORD = re.compile(rb"(?<=[!-~])[ \n]")
_NOWHERE = re.compile(rb"\A(?!)")


class Tokenization(NamedTuple):
    """Tokenizer steps. ``split`` returns (text indices, pre-tokens); no subword piece spans two pre-tokens.

    ``border`` matches the byte positions where a text can be split without changing its pre-tokens.
    """

    split: Callable[[pa.Array], tuple[np.ndarray, pa.DictionaryArray]]
    count_pieces: Callable[[str], int]
    border: re.Pattern = _NOWHERE


def load_tokenization(file: str) -> Tokenization:
    """Load a ``.tiktoken``, SentencePiece ``.model`` or JSON file. Raise ValueError if its steps are not separable."""
    if file.endswith(".tiktoken"):
        return _from_tiktoken(Path(file))
    if file.endswith(".model"):
        return _from_sentencepiece(SentencePieceProcessor(model_file=file))
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _from_byte_level(tokenizer)
        if is_plain_byte_level(tokenizer)
        else _from_custom_tokenizer(tokenizer)
    )


def _from_byte_level(tokenizer: Tokenizer) -> Tokenization:
    """Build the steps for a standard byte-level tokenizer, pre-tokenizing whole blocks of texts at once."""
    pre_tokenizer = PreTokenizer(tokenizer)
    added_tokens = (
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    border = _NOWHERE if any(map(_END_OF_WORD.search, added_tokens)) else _END_OF_WORD
    return Tokenization(
        pre_tokenizer.split,
        lambda token: len(tokenizer.encode(token, add_special_tokens=False)),
        border,
    )


def _from_tiktoken(file: Path) -> Tokenization:
    """Load BPE ranks with the standard byte-level pre-tokenizer and no special tokens, as the file defines neither."""
    ranks = {
        b64decode(piece): int(rank)
        for piece, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    encoding = Encoding(
        file.stem, pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    tokenizer = Tokenizer(BPE())
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    return Tokenization(
        PreTokenizer(tokenizer).split,
        lambda token: len(encoding.encode_ordinary(token)),
        _END_OF_WORD,
    )


def _from_custom_tokenizer(tokenizer: Tokenizer) -> Tokenization:
    """Apply the file's normalizer and pre-tokenizer to each text segment between added tokens."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_pattern = added_token_pattern(tokenizer)
    if pre_tokenizer is None or '"prepend_scheme": "first"' in json.dumps(
        json.loads(tokenizer.to_str())["pre_tokenizer"]
    ):
        raise ValueError(
            "the tokenizer must cut every stretch of text into pre-tokens by the same rule"
        )

    def pre_tokenize(text: str) -> list[str]:
        segments = added_pattern.split(text)[::2]
        normalized = (
            segments if normalizer is None else map(normalizer.normalize_str, segments)
        )
        tokens = [
            token
            for segment in normalized
            if segment
            for token, _ in pre_tokenizer.pre_tokenize_str(segment)
        ]
        return tokens + [_ADDED_TOKEN] * (len(segments) - 1)

    def count_pieces(token: str) -> int:
        return 1 if token == _ADDED_TOKEN else len(tokenizer.model.tokenize(token))

    return Tokenization(partial(_pre_tokenize_texts, pre_tokenize), count_pieces)


def _from_sentencepiece(processor: SentencePieceProcessor) -> Tokenization:
    """Use words with their leading spaces as pre-tokens. Encode them without the first space, which the model adds."""
    pieces = processor.id_to_piece(list(range(len(processor))))
    if processor.normalize("a") != "▁a" or any(map(_INNER_MARK.search, pieces)):
        raise ValueError(
            "the model must put a space before each text, and have no piece that spans two words"
        )
    return Tokenization(
        partial(
            _pre_tokenize_texts,
            lambda text: _MARKED_WORD.findall(processor.normalize(text)),
        ),
        lambda token: max(len(processor.encode(token[1:])), 1),
    )


def _pre_tokenize_texts(
    cut: Callable[[str], list[str]], texts: pa.Array
) -> tuple[np.ndarray, pa.DictionaryArray]:
    tokens = pa.array([cut(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    return (
        pc.list_parent_indices(tokens).to_numpy(),
        tokens.flatten().dictionary_encode(),
    )
