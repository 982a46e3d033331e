"""Vectorized pre-tokenization of a block of texts for a byte-level BPE tokenizer.

These tokenizers split text into runs of letters, digits, other symbols and whitespace. The last whitespace character
before a run is split off, and is attached to the run if it is a space. English contractions and added tokens form
their own pre-tokens. Subword tokens never cross these boundaries.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchlake.llm.arrays import sizes_to_offsets

# Suffixes that form a pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A letter, a digit and a symbol. A character that forms a run with none of them is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)
_UNKNOWN_CLASS = -1


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses byte-level regex splitting with no prefix space or normalizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )


def added_token_pattern(tokenizer: Tokenizer) -> re.Pattern:
    """Compile a regex with one capture group for the tokenizer's added tokens, which must be context-independent."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    has_normalizer = tokenizer.normalizer is not None
    if any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or (token.normalized and has_normalizer)
        for token in added_tokens
    ):
        raise ValueError(
            "added tokens that depend on their surroundings or on the normalizer are not supported"
        )
    longest_first = sorted(
        (token.content for token in added_tokens), key=len, reverse=True
    )
    return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


class PreTokenizer:
    """Splits texts like ``tokenizer``, probing it for character classes to avoid Unicode version mismatches."""

    def __init__(self, tokenizer: Tokenizer):
        if not is_plain_byte_level(tokenizer):
            raise ValueError(
                "only byte-level tokenizers that leave the text unchanged are supported"
            )
        self._rule = tokenizer.pre_tokenizer
        self._added = added_token_pattern(tokenizer)
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN_CLASS, np.int8)

    def split(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Split non-null ``texts``, returning each pre-token's text index and the dictionary-encoded pre-tokens."""
        split_texts = [self._added.split(text) for text in texts.to_pylist()]
        parts = [part for text in split_texts for part in text]
        sizes = [len(part) for part in parts]
        joined = "".join(parts)
        is_part_start = np.zeros(len(joined) + 1, bool)
        is_part_start[sizes_to_offsets(sizes)] = True
        in_added_token = np.repeat(
            [index % 2 == 1 for text in split_texts for index in range(len(text))],
            sizes,
        )
        is_boundary = (
            self._cuts(np.frombuffer(joined.encode("utf-32-le"), "<u4"), is_part_start)
            & ~in_added_token
            | is_part_start[:-1]
        )

        data = np.frombuffer(joined.encode(), np.uint8)
        starts = np.flatnonzero(is_boundary)
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data))
        tokens = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )
        counts = np.diff(
            starts.searchsorted(
                sizes_to_offsets([sum(map(len, text)) for text in split_texts])
            )
        )
        return (
            np.repeat(np.arange(len(split_texts)), counts),
            tokens.dictionary_encode(),
        )

    def _cuts(self, code_points: np.ndarray, is_part_start: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token. No rule looks across a part boundary."""
        char_classes = self._kinds_of(code_points)
        is_whitespace = char_classes == _WHITESPACE_CLASS
        is_boundary = (char_classes != np.roll(char_classes, 1)) & np.roll(
            code_points != ord(" "), 1
        ) | is_part_start[:-1]
        is_boundary |= is_whitespace & ~np.roll(is_whitespace, -1) & ~is_part_start[1:]

        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        is_boundary = np.append(is_boundary, True)
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_part_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return is_boundary[:-1]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNKNOWN_CLASS]
        ):
            class_matches = [
                len(self._rule.pre_tokenize_str(example + chr(code_point))) == 1
                for example in _CHAR_CLASS_EXAMPLES
            ]
            self._kinds[code_point] = [*class_matches, True].index(True)
        return self._kinds.take(code_points)
