"""Top-k search for users with similar hobbies, by Jaccard similarity, without an all-pairs comparison.

The search runs on distinct hobby sets, so users with identical hobbies share one search. Each set is first compared
with the top-ranked sets in its MinHash buckets. This gives its pruning threshold (``bar``): the similarity of its
k-th nearest neighbour.

All sets are then indexed in posting lists keyed by hobby and size, sorted by maximum possible overlap. A pair only
needs comparing under its rarest shared hobby, where the overlap is limited to that hobby and the more common ones
(prefix filtering). Sets probe the lists in pages of increasing size, raise their threshold after each page, and
skip a list once its upper bound cannot exceed the threshold. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from matchlake.analytics.block_scoring import BLOCK_SIZE, best_per_block
from matchlake.operators.frames import empty_frame
from matchlake.operators.joins import lookup_join
from matchlake.operators.windows import top_per_group, with_running_total
from matchlake.storage.scratch import materialize, materialize_to_parquet

MIN_HOBBIES = 3
MIN_SIMILARITY = 0.5
NUM_HASH_FUNCTIONS = 24
# Number of hobbies in a bucket key. Narrow buckets suit small sets, while wide ones stay selective.
BUCKET_WIDTHS = (2, 3, 4, 5, 7, 10)
PAGE_SIZE = 1_024

_PAGE_GROWTH_FACTOR = 4
_POSTING_LIST_KEY = ("hobby", "other_size")
# Larger than the rounding error of a similarity, but smaller than the gap between two distinct similarities.
_EPSILON = 1e-12


def find_similar_users(
    user_hobbies: DataFrame, count: int = 3, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return up to ``count`` nearest neighbours for each user with at least ``MIN_HOBBIES`` hobbies.

    Neighbours must reach ``MIN_SIMILARITY``. The result is exact for any ``page_size``. Ties are broken arbitrarily
    but deterministically.
    """
    # Keep one extra neighbour, because self-matches are filtered out at the end.
    top_k = count + 1
    users = materialize(_collect_hobby_sets(user_hobbies))
    sets = materialize(
        top_per_group(users, ["hobbies"], ["nutzer_id"], top_k)
        .groupBy("hobbies")
        .agg(
            F.min("nutzer_id").alias("set_id"),
            collect_list("nutzer_id").alias("members"),
        )
        .withColumn("size", size("hobbies"))
    )
    pairs = _with_similarity(generate_candidate_pairs(sets, top_k), sets)
    nearest = _select_nearest_neighbours(
        pairs.filter(col("similarity") >= MIN_SIMILARITY), sets, top_k
    )
    nearest = _search_by_hobby(sets, nearest, top_k, page_size)

    neighbours = nearest.drop("place").join(sets, "set_id")
    candidates = lookup_join(users, neighbours, "hobbies", "inner").filter(
        "nutzer_id <> neighbour_id"
    )
    top_matches = top_per_group(
        candidates, ["nutzer_id"], [desc("similarity"), "neighbour_id"], count
    )
    return top_matches.select("nutzer_id", "neighbour_id", "similarity")


def generate_candidate_pairs(sets: DataFrame, top_k: int) -> DataFrame:
    """Pair each (set_id, hobbies, size) row with itself and a bounded number of others, as (set_id, other_id).

    For each hash function, a set's lowest-hashing hobbies form a bucket key that similar sets are likely to share.
    Among the sets containing those hobbies, smaller ones tend to be more similar, so the ``top_k`` smallest give a
    cheap initial approximation of the nearest neighbours.
    """
    permutation_expr = "sort_array(transform(hobbies, hobby -> (xxhash64(seed, hobby) AS draw, hobby AS hobby))).hobby"
    buckets = (
        sets.withColumn("seed", explode(lit(list(range(NUM_HASH_FUNCTIONS)))))
        .selectExpr("set_id", "size", f"{permutation_expr} AS shuffled")
        .withColumn("width", explode(lit(list(BUCKET_WIDTHS))))
        .filter(
            col("width").between(
                least(col("size") * MIN_SIMILARITY, lit(3)), col("size")
            )
        )
        .selectExpr(
            "set_id",
            "size",
            "xxhash64(sort_array(slice(shuffled, 1, width))) AS bucket",
        )
    )
    buckets = materialize(buckets.distinct())
    representatives = top_per_group(
        buckets, ["bucket"], ["size", xxhash64("bucket", "set_id")], top_k
    )
    pairs = lookup_join(
        buckets,
        representatives.selectExpr("bucket", "set_id AS other_id"),
        "bucket",
        "inner",
    )
    return (
        pairs.select("set_id", "other_id")
        .union(sets.select("set_id", "set_id"))
        .distinct()
    )


def _collect_hobby_sets(user_hobbies: DataFrame) -> DataFrame:
    """Return (nutzer_id, hobbies) for users with at least ``MIN_HOBBIES``. The hobby catalogue bounds the set size."""
    hobbies = sort_array(collect_set("hobby_id"))
    users = user_hobbies.groupBy("nutzer_id").agg(
        hobbies.alias("hobbies"), F.count("*").alias("links")
    )
    return users.filter(col("links") >= MIN_HOBBIES).drop("links")


def _with_similarity(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    set_hobbies = sets.select("set_id", "hobbies")
    joined = lookup_join(
        lookup_join(pairs, set_hobbies, "set_id"),
        set_hobbies.toDF("other_id", "others"),
        "other_id",
    )
    overlap = size(array_intersect("hobbies", "others"))
    jaccard = overlap / (size("hobbies") + size("others") - overlap)
    return joined.select("set_id", "other_id", jaccard.alias("similarity"))


def _select_nearest_neighbours(
    pairs: DataFrame, sets: DataFrame, top_k: int
) -> DataFrame:
    """Expand pairs to one row per member of the other set (``neighbour_id``) and keep the ``top_k`` per set."""
    members = sets.select("set_id", explode("members").alias("neighbour_id"))
    neighbours = lookup_join(pairs, members, {"other_id": "set_id"}, "inner")
    return materialize(
        top_per_group(
            neighbours, ["set_id"], [desc("similarity"), "neighbour_id"], top_k
        )
    )


def _search_by_hobby(
    sets: DataFrame, nearest: DataFrame, top_k: int, page_size: int
) -> DataFrame:
    """Refine ``nearest`` by scanning the posting lists page by page until no better match is possible."""
    entries = materialize_to_parquet(_build_prefix_index(sets))
    postings = entries.withColumnRenamed("size", "other_size")
    ranked = with_running_total(
        postings, _POSTING_LIST_KEY, [desc("reach"), "set_id"], lit(1), "rank"
    )
    page_of_rank = ceil(log(float(_PAGE_GROWTH_FACTOR), ceil(col("rank") / page_size)))
    paged_postings = materialize_to_parquet(
        ranked.select(*postings.columns, page_of_rank.alias("page"))
    )

    for page_number in range(paged_postings.agg(F.max("page") + 1).first()[0] or 0):
        page = paged_postings.filter(col("page") == page_number)
        probes = materialize_to_parquet(_prune_probes(entries, page, nearest, top_k))
        if probes.isEmpty():
            break
        matches = _find_top_matches_in_page(probes, page, top_k)
        nearest = _select_nearest_neighbours(
            nearest.select(*matches.columns).union(matches).distinct(), sets, top_k
        )
    return nearest


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Return one row per set and hobby, for hobbies that could be the rarest one shared with a neighbour.

    ``reach`` is the maximum overlap in that case: that hobby plus the set's more common ones.
    """
    entries = sets.select(
        "set_id", "hobbies", "size", explode("hobbies").alias("hobby")
    )
    with_frequency = lookup_join(
        entries, entries.groupBy("hobby").count(), "hobby", "inner"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "hobby")
    ranked = with_frequency.select(
        *entries.columns, row_number().over(frequency_window).alias("reach")
    )
    return ranked.filter(col("reach") >= col("size") * MIN_SIMILARITY)


def _prune_probes(
    entries: DataFrame, page: DataFrame, nearest: DataFrame, top_k: int
) -> DataFrame:
    """Return one probe per entry and posting list where this or a later page can reach the ``needed`` overlap."""
    thresholds = nearest.filter(col("place") == top_k).select(
        "set_id", col("similarity").alias("bar")
    )
    upper_bounds = page.groupBy(*_POSTING_LIST_KEY).agg(
        F.max("reach").alias("other_reach")
    )
    # The pruning threshold is exclusive, whereas MIN_SIMILARITY is inclusive.
    target_similarity = coalesce(col("bar") + _EPSILON, lit(MIN_SIMILARITY - _EPSILON))
    min_overlap = ceil(
        (col("size") + col("other_size")) * target_similarity / (1 + target_similarity)
    )
    # The overlap of two distinct sets is always smaller than the larger set.
    max_overlap = least("reach", "other_reach", greatest("size", "other_size") - 1)
    probes = lookup_join(
        entries.join(thresholds, "set_id", "left"), upper_bounds, "hobby", "inner"
    )
    return probes.filter(min_overlap <= max_overlap).select(
        "set_id", "hobbies", "size", *_POSTING_LIST_KEY, min_overlap.alias("needed")
    )


def _find_top_matches_in_page(
    probes: DataFrame, page: DataFrame, top_k: int
) -> DataFrame:
    """Return (set_id, other_id, similarity) for each probe's top matches in each block of its posting list page.

    Each probe gives its own hobbies a weight of 1, so the score equals the overlap. The sum of both set sizes is
    passed through in the ``wanted`` column.
    """
    unit_weights = "transform(hobbies, hobby_id -> struct(hobby_id, 1 AS weight))"
    queries = probes.selectExpr(
        "set_id AS id",
        *_POSTING_LIST_KEY,
        "hobbies",
        f"{unit_weights} AS ratings",
        "size + other_size AS wanted",
        "needed AS bar",
    )
    candidates = page.selectExpr(
        "set_id AS id",
        *_POSTING_LIST_KEY,
        "hobbies",
        f"slice({unit_weights}, 1, 0) AS ratings",
    )
    empty_likes = empty_frame(page.sparkSession, "liker_id long, liked_nutzer_id long")
    scores = best_per_block(
        queries, candidates, empty_likes, _POSTING_LIST_KEY, top_k, BLOCK_SIZE
    )
    jaccard = "own_score / (wanted - own_score)"
    return scores.selectExpr(
        "id AS set_id", "candidate_id AS other_id", f"{jaccard} AS similarity"
    )
