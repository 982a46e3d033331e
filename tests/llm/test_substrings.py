"""Test substring deduplication and its FM-index against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.llm.arrays import sizes_to_offsets
from matchlake.llm.fm_index import FMIndex, WaveletTree
from matchlake.llm.substrings import remove_duplicate_substrings
from matchlake.llm.words import Words
from tests.llm.support import make_corpus, random_text
from tests.support import rows


def brute_force(texts, window):
    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        deduplicated = b" ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        result.append((doc_id, len(words), len(removed), deduplicated.decode()))
    return result


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\x1c é", max_size=12), max_size=5))
def test_words_split_on_ascii_whitespace_only(texts):
    words = Words([text.encode() for text in texts])
    positions = np.arange(words.counts.sum())
    assert words.phrases(positions, positions + 1) == [
        word for text in texts for word in text.encode().split()
    ]
    assert words.counts.tolist() == [len(text.encode().split()) for text in texts]


def test_wavelet_tree_rank_matches_brute_force_and_size_is_near_entropy():
    sequence = np.unique(
        np.random.default_rng(0).zipf(1.6, 20_000), return_inverse=True
    )[1]
    tree = WaveletTree(sequence)
    symbols = sequence[:300]
    positions = np.random.default_rng(1).integers(0, len(sequence) + 1, 300)
    expected = [
        np.count_nonzero(sequence[:position] == symbol)
        for symbol, position in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions[None])[0].tolist() == expected

    probabilities = np.bincount(sequence) / len(sequence)
    bits_per_symbol = sum(64 * len(level._words) for level in tree._levels) / len(
        sequence
    )
    assert (
        bits_per_symbol
        < 1.1 - (probabilities * np.log2(probabilities)).sum()
        < np.log2(len(probabilities))
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=8),
    st.integers(1, 3),
)
def test_matching_statistics_return_longest_match_lengths(passages, min_occurrences):
    symbols = np.unique(list("".join(passages)), return_inverse=True)[1]
    offsets = sizes_to_offsets([len(passage) for passage in passages])
    suffixes = [
        passage[start:] for passage in passages for start in range(len(passage))
    ]
    expected = [
        max(
            [
                0,
                *(
                    n
                    for n in range(len(suffix) + 1)
                    if sum(other.startswith(suffix[:n]) for other in suffixes)
                    >= min_occurrences
                ),
            ]
        )
        for suffix in suffixes
    ]
    lengths, _ = FMIndex(symbols, offsets, 3).matching_statistics(
        symbols, offsets, np.full(len(passages), min_occurrences)
    )
    assert lengths.tolist() == expected


def test_keeps_first_occurrence_and_ignores_matches_shorter_than_window(spark):
    shared = random_text(0, 20)
    texts = [
        f"{shared} end",
        f"start\n{shared.replace(' ', '\t ')} rest",
        f"{random_text(0, 19)} other",
        shared.upper(),
    ]
    assert rows(
        remove_duplicate_substrings(make_corpus(spark, texts)),
        "doc_id",
        "removed",
        "text",
    ) == [
        (0, [], texts[0]),
        (1, [{"start": 1, "stop": 21}], "start rest"),
        (2, [], texts[2]),
        (3, [], texts[3]),
    ]


@pytest.mark.parametrize(
    "window, sizes", [(20, [16_384]), (20, [96]), (3, [400]), (20, [16_384, 50])]
)
def test_deduplication_matches_brute_force_across_shard_and_chunk_sizes(
    spark, window, sizes
):
    rng = random.Random(1)
    passages = [
        random_text(seed, rng.randrange(1, 40), vocabulary=30) for seed in range(12)
    ]
    texts = [
        " ".join([*rng.choices(passages, k=4), passages[0], random_text(n, 5)])
        for n in range(150)
    ]
    texts += [texts[0]] * 60 + [
        "a " * 500,
        "a b " * 21,
        "a " * 20,
        "once " * 21,
        None,
        "",
    ]
    result = remove_duplicate_substrings(make_corpus(spark, texts), window, *sizes)
    assert rows(result, "doc_id", "n_words", "n_removed", "text") == brute_force(
        texts, window
    )


def test_duplicate_crossing_chunk_boundaries_is_merged_into_one_span(spark):
    result = remove_duplicate_substrings(
        make_corpus(
            spark, ["", f"{random_text(1, 900)} and {random_text(1, 700)} end", None]
        ),
        piece_bytes=300,
    )
    assert rows(result.filter("n_removed > 0"), "doc_id", "removed") == [
        (1, [{"start": 901, "stop": 1601}])
    ]
