"""Test phrase and proximity matching against hand-computed and brute-force results."""

from functools import partial

from matchlake.llm import decontamination
from matchlake.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import BENCHMARK_SCHEMA, make_corpus, random_text
from tests.support import make_df, rows, settings, values, collect_job_metrics


def test_index_contains_every_term_and_an_end_of_document_marker(spark):
    assert rows(
        build_index(make_corpus(spark, ["Äb_C9 ÄB", None])),
        "doc_id",
        "position",
        "term",
    ) == [
        (0, 0, "Äb"),
        (0, 1, "c9"),
        (0, 2, "Äb"),
        (0, 3, "."),
        (1, 0, "."),
    ]


def test_exact_phrases_are_hits_and_shifted_words_are_near_matches(spark):
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(9, "a b c d e f g h i j k"), (10, "A, b; c d e f g h i j"), (3, "x y")],
    )
    documents = make_corpus(
        spark,
        [
            "so A-b c d e f g h i j k!",
            "a b c d e f g h i",
            "b c d e f one two g h i j k",
            "b c d e f one two three g h i j k",
            "x y and y x y",
            None,
        ],
    )
    assert rows(find_contamination(documents, benchmark)) == [
        (0, 12, 11, ["10", "9"], []),
        (1, 9, 0, [], []),
        (2, 12, 0, [], ["9"]),
        (3, 13, 0, [], []),
        (4, 6, 4, ["3"], []),
        (5, 0, 0, [], []),
    ]
    assert values(drop_contaminated(documents, benchmark), "doc_id") == [1, 2, 3, 5]


def test_window_matching_agrees_with_brute_force_on_small_vocabulary(spark):
    texts = [random_text(seed, 80, vocabulary=4).split() for seed in range(40)]
    items = [
        random_text(100 + size, size, vocabulary=4).split() for size in range(1, 12)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        hits = [
            (str(item_id), position + offset)
            for item_id, item in enumerate(items)
            for ngram in (
                item[start : start + 5] for start in range(max(len(item) - 4, 1))
            )
            for position in range(len(words))
            if words[position : position + len(ngram)] == ngram
            for offset in range(len(ngram))
        ]
        expected.append(
            (
                doc_id,
                len({position for _, position in hits}),
                sorted({item_id for item_id, _ in hits}),
            )
        )
    benchmark = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items))))
    result = find_contamination(
        make_corpus(spark, [*map(" ".join, texts)]), benchmark, window=5
    )
    assert rows(result, "doc_id", "n_hit", "item_ids") == expected


def test_common_postings_are_not_shuffled_when_the_windows_cannot_be_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
    monkeypatch.setattr(
        decontamination, "prefilter", partial(decontamination.prefilter, max_bytes=0)
    )
    index = build_index(make_corpus(spark, ["the rare word", *["the " * 1000] * 100]))
    windows = decontamination.build_benchmark_windows(
        make_df(spark, BENCHMARK_SCHEMA, [(1, "the rare word")])
    )
    matched_ids = []
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics = collect_job_metrics(
            spark,
            lambda: matched_ids.extend(
                values(decontamination.match_windows(index, windows), "doc_id")
            ),
        )
    assert matched_ids == [0] and metrics.shuffled_rows < 10_000
