"""Benchmark decontamination with a positional inverted index, using only DataFrame functions.

The index stores one posting per term occurrence. Each benchmark window (word n-gram) is matched rarest term first:
subtracting the term's offset from each of its positions gives the candidate starts. These are intersected with the
postings of the second rarest term and then the remaining terms, so the long posting lists of common words are joined
with only a few candidates.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    transform,
    translate,
    when,
    zeroifnull,
)

from matchlake.llm.corpus import checkpoint_step, deduplicate_by_key, exclude_documents
from matchlake.operators.frames import evaluate_once, literal_frame
from matchlake.operators.joins import broadcast_if_small, lookup_join, prefilter

WINDOW_WORDS = 10
SLOP = 2

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Sentinel that cannot match a word. It is appended to each document, so its position is the document's word count.
_END_MARKER = "."


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Measure each document's overlap with the (item_id, text) rows of ``benchmark``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match), ``item_ids`` (items matched exactly,
    as sorted strings) and ``near_item_ids`` (items matched only within ``slop``). Null text is treated as empty in
    both tables. Items with a null ID count towards ``n_hit`` but are not listed, and matches from rows of the same
    item are combined. Documents are deduplicated by ID, and those with a null ID are dropped.
    """
    windows, index = _build_windows_and_index(documents, benchmark, window)
    matches = checkpoint_step(match_windows(index, windows, slop))

    hit_words = matches.filter("distance = 0").selectExpr(
        "doc_id", "explode(sequence(start, start + size - 1)) AS word"
    )
    hit_counts = hit_words.groupBy("doc_id").agg(count_distinct("word").alias("n_hit"))
    best_matches = matches.groupBy("doc_id", "window_id").agg(
        F.min("distance").alias("distance")
    )
    item_matches = lookup_join(
        best_matches,
        broadcast_if_small(windows.select("window_id", "item_id")),
        "window_id",
    )
    items_per_doc = item_matches.groupBy("doc_id").agg(
        expr("collect_set(item_id) FILTER (WHERE distance = 0) AS exact"),
        collect_set("item_id").alias("matched"),
    )
    doc_lengths = index.filter(col("term") == _END_MARKER)
    return doc_lengths.join(
        items_per_doc.join(hit_counts, "doc_id", "left"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "bigint(position) AS n_words",
        "zeroifnull(n_hit) AS n_hit",
        "coalesce(array_sort(exact), array()) AS item_ids",
        "coalesce(array_sort(array_except(matched, exact)), array()) AS near_item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain an exact match of any benchmark window, keeping all columns."""
    windows, index = _build_windows_and_index(documents, benchmark, window)
    return exclude_documents(
        documents, match_windows(index, windows, slop=0).select("doc_id").distinct()
    )


def build_benchmark_windows(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Split benchmark items into sliding windows and return distinct (item_id, window_id, terms) rows.

    A non-empty item shorter than ``window`` yields one window. Identical windows share an ID across items.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = evaluate_once(
        benchmark.select("item_id", "text"), "words", transform(_words(), _ascii_lower)
    )
    starts = f"sequence(1, greatest(size(words) - {window - 1}, 1))"
    item_windows = items.filter("size(words) > 0").selectExpr(
        "string(item_id) AS item_id",
        f"explode(transform({starts}, start -> slice(words, start, {window}))) AS terms",
    )
    window_ids = checkpoint_step(
        item_windows.select("terms")
        .distinct()
        .withColumn("window_id", monotonically_increasing_id())
    )
    return checkpoint_step(lookup_join(item_windows.distinct(), window_ids, "terms"))


def build_index(documents: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Build and checkpoint an inverted index of (term, doc_id, position) postings.

    If ``terms`` is given and small enough to broadcast, postings for other words are omitted.
    """
    words = posexplode_outer(array_append(_words(), _END_MARKER)).alias(
        "position", "word"
    )
    postings = deduplicate_by_key(documents).select("doc_id", words)
    postings = postings.select(
        _ascii_lower(col("word")).alias("term"), "doc_id", "position"
    )
    if terms is not None:
        vocabulary = terms.unionByName(
            literal_frame(
                documents.sparkSession, [{"term": _END_MARKER}], "term string"
            )
        )
        postings = prefilter(checkpoint_step(vocabulary.distinct()))(postings)
    return checkpoint_step(postings)


def match_windows(index: DataFrame, windows: DataFrame, slop: int = SLOP) -> DataFrame:
    """Return (doc_id, window_id, start, size, distance) for every window match in the index.

    A match is anchored on the window's rarest term, with ties broken by lowest offset. Every other term must be within
    ``slop`` words of its expected position. ``distance`` is the largest such shift, or 0 for an exact phrase match.
    """
    ranked_terms = checkpoint_step(_rank_terms_by_rarity(index, windows))
    anchor_terms = ranked_terms.filter("rarity = 1").select(
        "term", "window_id", "offset", "size"
    )
    # Prefilter to keep common terms' postings out of the shuffle when there are too many windows to broadcast.
    anchor_postings = prefilter(anchor_terms.select("term"))(index)
    candidates = lookup_join(
        anchor_postings, broadcast_if_small(anchor_terms), "term", "inner"
    ).selectExpr(
        "doc_id", "window_id", "position - offset AS start", "size", "0 AS distance"
    )
    # One- and two-word windows run out of terms, so they recheck their last-ranked term.
    second_terms = ranked_terms.filter("rarity = least(size, 2)").withColumn(
        "needed", lit(1)
    )
    other_terms = ranked_terms.filter("rarity >= least(size, 3)").withColumn(
        "needed", expr("greatest(size - 2, 1)")
    )
    pair_matches = checkpoint_step(
        _intersect_postings(
            candidates,
            prefilter(second_terms.select("term"))(index),
            second_terms,
            slop,
        )
    )
    candidate_postings = prefilter(
        checkpoint_step(pair_matches.select("doc_id").distinct())
    )(index)
    return _intersect_postings(pair_matches, candidate_postings, other_terms, slop)


def _build_windows_and_index(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    windows = build_benchmark_windows(benchmark, window)
    return windows, build_index(
        documents, windows.select(explode("terms").alias("term"))
    )


def _rank_terms_by_rarity(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Rank each window's terms by posting list length, returning (window_id, size, offset, term, rarity)."""
    window_terms = windows.dropDuplicates(["window_id"]).selectExpr(
        "window_id", "size(terms) AS size", "posexplode(terms) AS (offset, term)"
    )
    terms_with_counts = lookup_join(window_terms, index.groupBy("term").count(), "term")
    rarity = row_number().over(
        Window.partitionBy("window_id").orderBy(zeroifnull("count"), "offset")
    )
    return terms_with_counts.withColumn("rarity", rarity).drop("count")


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, window_terms: DataFrame, slop: int
) -> DataFrame:
    """Keep candidates that have a matching posting for all ``needed`` terms of their window.

    The join key includes document and position, so common terms and common windows do not create hot keys.
    """
    probes = lookup_join(
        candidates,
        broadcast_if_small(
            window_terms.select("window_id", "offset", "term", "needed")
        ),
        "window_id",
    )
    probes = probes.withColumn("shift", explode(lit(list(range(-slop, slop + 1)))))
    term_matches = probes.withColumn("position", expr("start + offset + shift")).join(
        postings, postings.columns
    )
    key_cols = ["doc_id", "window_id", "start", "size", "needed"]
    best_matches = term_matches.groupBy(*key_cols, "offset").agg(
        expr("min(greatest(distance, abs(shift))) AS distance")
    )
    match_counts = best_matches.groupBy(*key_cols).agg(
        F.max("distance").alias("distance"), count("*").alias("found")
    )
    return match_counts.filter("found = needed").drop("found", "needed")


def _words() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(_WORD), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase ASCII letters only. ``lower`` is much faster than ``translate`` but also changes non-ASCII letters."""
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
