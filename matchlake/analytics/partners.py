"""Top-k partner recommendations among users with the same postal code and town.

Seekers with the same blocking key (location, gender and wanted gender) share a candidate pool. Each seeker is first
scored against the *head* of the pool, the candidates with the smallest ids, which covers most pools entirely. In
larger pools this sets an initial threshold for each seeker: the total score of their k-th best candidate.

The remaining candidates go into an inverted index by trait, sorted by descending score upper bound. A pair only needs
to be scored under its rarest shared trait, where its total is bounded by the weights of that trait and all more
frequent ones. Posting lists are scanned in pages of increasing size. Each page raises the seeker's threshold, and a
list is pruned once its upper bound cannot beat that threshold, as in the MaxScore algorithm of Turtle and Flood
(1995). The longest lists have the lowest bounds. The result is exact.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    log,
    zeroifnull,
)

from matchlake.analytics.block_scoring import BLOCK_SIZE, best_per_block
from matchlake.analytics.tastes import with_preferences
from matchlake.model import Tables
from matchlake.operators.joins import lookup_join
from matchlake.operators.windows import top_per_group, with_running_total
from matchlake.storage.scratch import materialize, materialize_to_parquet

HEAD_SIZE = 1_000
FIRST_PAGE_SIZE = 128

Scorer = Callable[..., DataFrame]

_PAGE_GROWTH_FACTOR = 4
_BLOCKING_KEY = ("plz", "ort", "gender", "wanted")
_TRAIT_KEY = (*_BLOCKING_KEY, "rater", "hobby_id")
_ENTRY_COLUMNS = ("id", *_TRAIT_KEY, "hobbies", "ratings")
_TOTAL_SCORE_EXPR = "own_score + their_score"


def suggest_partners(
    tables: Tables,
    count: int = 5,
    head_size: int = HEAD_SIZE,
    block_size: int = BLOCK_SIZE,
    page_size: int = FIRST_PAGE_SIZE,
) -> DataFrame:
    """Return each user's top ``count`` candidates, excluding those already liked and breaking ties by smallest id.

    ``own_score`` is the sum of the user's ratings of the candidate's hobbies, and ``their_score`` is the reverse.
    ``head_size``, ``block_size`` and ``page_size`` tune execution and do not affect the result.
    """
    users = (
        tables["nutzer"]
        .select("id", "plz", "ort", col("geschlecht_id").alias("gender"))
        .dropna()
    )
    seekers = materialize(
        with_preferences(users, tables)
        .withColumn("wanted", explode("interests"))
        .drop("interests")
    )
    candidates = seekers.withColumns({"gender": col("wanted"), "wanted": col("gender")})

    head_candidates = materialize(
        top_per_group(candidates, _BLOCKING_KEY, ["id"], head_size)
    )
    score = partial(
        best_per_block, likes=tables["likes"], count=count, block_size=block_size
    )
    top_candidates = score(
        seekers.withColumn("bar", lit(None).cast("bigint")),
        head_candidates,
        group=_BLOCKING_KEY,
    )
    large_pools = head_candidates.filter(col("place") == head_size).select(
        *_BLOCKING_KEY, col("id").alias("end_of_head")
    )
    if not large_pools.isEmpty():
        tail_candidates = lookup_join(
            candidates, large_pools, _BLOCKING_KEY, "inner"
        ).filter("id > end_of_head")
        large_pool_seekers = lookup_join(
            seekers, large_pools, _BLOCKING_KEY, "left_semi"
        )
        top_candidates = _search_by_trait(
            large_pool_seekers,
            tail_candidates,
            materialize(_select_top_candidates(top_candidates, count)),
            score,
            count,
            page_size,
        )

    suggestions = _select_top_candidates(top_candidates, count, seeker=["id"])
    return suggestions.select(
        col("id").alias("nutzer_id"),
        "place",
        "candidate_id",
        "own_score",
        "their_score",
    )


def _explode_traits(users: DataFrame, role: str) -> DataFrame:
    """Return one row per user and trait. A pair's total score sums both users' ``weight`` over their shared traits.

    A trait is a hobby plus its ``rater``: the role that rates the hobby, while the other role has it. All users
    also share one catch-all trait with no rater.
    """
    other_role = "seeker" if role == "candidate" else "candidate"
    traits_expr = f"""concat(
        transform(ratings, r -> struct('{role}' AS rater, r.hobby_id AS hobby_id, r.praeferenz AS weight)),
        transform(hobbies, h -> struct('{other_role}' AS rater, h AS hobby_id, 0 AS weight)),
        array(struct('nobody' AS rater, 0L AS hobby_id, 0 AS weight))
    )"""
    return users.select(
        "id", *_BLOCKING_KEY, "hobbies", "ratings", inline(expr(traits_expr))
    )


def _search_by_trait(
    seekers: DataFrame,
    candidates: DataFrame,
    top_candidates: DataFrame,
    score: Scorer,
    count: int,
    page_size: int,
) -> DataFrame:
    """Refine ``top_candidates`` by paging through each trait's posting list until it cannot improve the result."""
    postings = _explode_traits(candidates, "candidate")
    trait_stats = materialize_to_parquet(
        postings.groupBy(*_TRAIT_KEY).agg(
            F.count("*").alias("offers"),
            F.max("weight").alias("best_offer"),
            F.min("id").alias("first_id"),
        )
    )
    postings_with_bounds = materialize_to_parquet(
        lookup_join(postings, trait_stats, _TRAIT_KEY, "inner").select(
            *_ENTRY_COLUMNS, _score_upper_bound("weight").alias("reach")
        )
    )
    ranked_postings = with_running_total(
        postings_with_bounds, _TRAIT_KEY, [desc("reach"), "id"], lit(1), "rank"
    )
    page_expr = ceil(log(float(_PAGE_GROWTH_FACTOR), ceil(col("rank") / page_size)))
    inverted_index = materialize_to_parquet(
        ranked_postings.select(*_ENTRY_COLUMNS, "reach", page_expr.alias("page"))
    )

    probe_filter = "weight + best_offer > 0 OR rater = 'nobody'"
    probes = lookup_join(
        _explode_traits(seekers, "seeker"), trait_stats, _TRAIT_KEY, "inner"
    ).filter(probe_filter)
    probes = probes.select(
        *_ENTRY_COLUMNS,
        "first_id",
        _score_upper_bound("weight").alias("own"),
        _score_upper_bound("best_offer").alias("theirs"),
    )
    for page_number in itertools.count():
        page_postings = inverted_index.filter(col("page") == page_number)
        probes = materialize(
            _prune_probes(probes.drop("bar"), page_postings, top_candidates, count)
        )
        if probes.isEmpty():
            return top_candidates
        page_scores = score(
            probes.select(*_ENTRY_COLUMNS, "bar"), page_postings, group=_TRAIT_KEY
        )
        top_candidates = materialize(
            _select_top_candidates(
                top_candidates.drop("place").unionByName(page_scores).distinct(), count
            )
        )


def _score_upper_bound(weight_col: str) -> Column:
    """Return the most a user's ``weight_col`` can add to a pair's score if this row is their rarest shared trait."""
    frequency_window = Window.partitionBy("id", *_BLOCKING_KEY).orderBy(
        desc("offers"), "rater", "hobby_id"
    )
    preceding_window = frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    return col(weight_col) + zeroifnull(
        F.sum(greatest(weight_col, lit(0))).over(preceding_window)
    )


def _prune_probes(
    probes: DataFrame, page_postings: DataFrame, top_candidates: DataFrame, count: int
) -> DataFrame:
    """Keep probes that could improve the seeker's top k on this or a later page, adding the threshold as ``bar``."""
    kth_candidates = top_candidates.filter(col("place") == count)
    thresholds = kth_candidates.selectExpr(
        "id", "wanted", f"{_TOTAL_SCORE_EXPR} AS bar", "candidate_id AS last_id"
    )
    page_bounds = page_postings.groupBy(*_TRAIT_KEY).agg(F.max("reach").alias("reach"))
    return (
        lookup_join(probes, page_bounds, _TRAIT_KEY, "inner")
        .join(thresholds, ["id", "wanted"], "left")
        .filter(
            "bar IS NULL OR own + least(theirs, reach) + int(first_id < last_id) > bar"
        )
        .select(*probes.columns, "bar")
    )


def _select_top_candidates(
    scores: DataFrame, count: int, seeker: Sequence[str] = ("id", "wanted")
) -> DataFrame:
    return top_per_group(
        scores, seeker, [expr(_TOTAL_SCORE_EXPR).desc(), "candidate_id"], count
    )
