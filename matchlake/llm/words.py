"""Split a block of texts on ASCII whitespace and store the words as flat arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from matchlake.llm.arrays import BLOCK_BYTES, sizes_to_offsets, expand_runs

HASH_SEED = 42
PIECE_BYTES = BLOCK_BYTES * 5 // 4

_SPACE = ord(" ")
_BEFORE_SPACE = re.compile(b" ")
_LOW_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
# Byte translation tables that map ASCII whitespace to spaces; LOWER_CASE also maps A-Z to a-z.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()


class Words:
    """A flat word buffer. ``data`` holds all words, each followed by one space.

    Word ``i`` starts at ``offsets[i]``, and text ``j`` has the words from ``bounds[j]`` up to ``bounds[j + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], translation: bytes = PRESERVE_CASE):
        raw = np.frombuffer(b" ".join([*texts, b""]).translate(translation), np.uint8)
        in_word = raw != _SPACE
        after_word = np.roll(in_word, 1) & ~in_word
        self.data = raw[in_word | after_word]
        self.offsets = np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])
        self.bounds = np.searchsorted(
            np.flatnonzero(after_word),
            sizes_to_offsets([len(text) + 1 for text in texts]),
        )
        self.counts = np.diff(self.bounds)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each range. Ranges must be non-empty."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(
                self.offsets[starts].tolist(), (self.offsets[stops] - 1).tolist()
            )
        ]

    def phrase_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of the space-joined words of each range."""
        data = self.data.tobytes()
        ranges = zip(
            memoryview(self.offsets[starts]), memoryview(self.offsets[stops] - 1)
        )
        return np.fromiter(
            (xxh64_intdigest(data[a:b], HASH_SEED) for a, b in ranges),
            np.uint64,
            len(starts),
        )

    def encode(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning each word's index and the dictionary's ``data`` and ``offsets``."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).dictionary_encode()
        offsets = sizes_to_offsets(pc.binary_length(encoded.dictionary).to_numpy())
        data = np.frombuffer(encoded.dictionary.buffers()[2], np.uint8, offsets[-1])
        return encoded.indices.to_numpy(), data, offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word: the sum of the hashes of its 8-byte chunks, each salted by position."""
        sizes = np.diff(self.offsets)
        chunk_counts = (sizes + 7) >> 3
        word_idx, chunk_idx = expand_runs(chunk_counts)
        unaligned = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        values = unaligned[
            self.offsets[word_idx] + 8 * chunk_idx
        ] & _LOW_BYTE_MASKS.take(sizes[word_idx] - 8 * chunk_idx, mode="clip")
        salts = _splitmix64(
            np.arange(1, chunk_counts.max(initial=0) + 1, dtype=np.uint64)
        )
        prefix_sums = np.cumsum(_splitmix64(values ^ salts[chunk_idx]))[
            np.cumsum(chunk_counts) - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))


class Part(NamedTuple):
    """A batch of pieces from consecutive texts, with each piece's text index and first word position in that text.

    ``lead_in`` is the number of words by which each piece overlaps the previous one.
    """

    texts: np.ndarray
    first: np.ndarray
    lead_in: np.ndarray
    pieces: list[bytes]
    words: Words


def iter_pieces(
    texts: Sequence[bytes],
    translation: bytes | None,
    size: int = PIECE_BYTES,
    border: re.Pattern = _BEFORE_SPACE,
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Apply ``translation`` to the texts and yield (text indices, pieces) in batches of about ``size`` bytes.

    Texts are split where ``border`` matches, so the arrays built from a batch stay small even for very long texts.
    """
    text_indices = []
    pieces = []
    remaining_bytes = size
    for text_idx, text in enumerate(texts):
        text, stop = text.translate(translation), None
        while stop != len(text):
            if remaining_bytes <= 0:
                yield np.array(text_indices, np.int64), pieces
                text_indices = []
                pieces = []
                remaining_bytes = size
            start = stop or 0
            stop = (
                match.start()
                if (match := border.search(text, start + remaining_bytes))
                else len(text)
            )
            text_indices.append(text_idx)
            pieces.append(text[start:stop])
            remaining_bytes -= stop - start
    yield np.array(text_indices, np.int64), pieces


def iter_parts(
    texts: Sequence[bytes],
    overlap: int,
    size: int = PIECE_BYTES,
    translation: bytes = PRESERVE_CASE,
) -> Iterator[Part]:
    """Yield a ``Part`` per ``iter_pieces`` batch. Consecutive pieces of a text share up to ``overlap`` words."""
    last_text_idx, tail, words_seen = -1, [], 0
    for text_indices, pieces in iter_pieces(texts, translation, size):
        first_word, lead_in = np.zeros((2, len(text_indices)), np.int64)
        if text_indices[0] == last_text_idx:
            pieces[0], first_word[0], lead_in[0] = (
                b" ".join([*tail, pieces[0]]),
                words_seen - len(tail),
                len(tail),
            )
        words = Words(pieces)
        last_text_idx = text_indices[-1]
        words_seen = first_word[-1] + words.counts[-1]
        tail = pieces[-1].rsplit(maxsplit=overlap)[-overlap:] if overlap else []
        yield Part(text_indices, first_word, lead_in, pieces, words)


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Extend each sequence hash in ``hashes`` with the hash of its next element, given in ``following``."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += following
    return mixed


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
