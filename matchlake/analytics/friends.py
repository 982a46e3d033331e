"""Connected components and friend-of-friend recommendations on the graph of accepted friendships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    length,
    lit,
    sequence,
    sort_array,
)

from matchlake.model import ACCEPTED
from matchlake.operators.frames import union_all
from matchlake.operators.graph import symmetrize_edges, connected_components
from matchlake.operators.joins import lookup_join, with_totals
from matchlake.operators.keys import USER_PAIR_COLUMNS
from matchlake.operators.windows import top_per_group, with_running_total
from matchlake.storage.scratch import materialize

# Users with more friends than this are hubs. A hub's friends are ranked instead of joined pairwise.
HUB_DEGREE = 100
# Users with more hubs than this have too many hub subsets to enumerate and fall back to the two-hop join, as do users
# whose hubs have fewer friends than subsets. Up to this limit, per-user cost is bounded regardless of graph size.
HUBS_PER_USER = 20


def find_friend_components(friendships: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's connected component (labelled by its smallest id), its size and the user's friend count."""
    edges = materialize(
        friendships.filter(col("zustand") == ACCEPTED).select(*USER_PAIR_COLUMNS)
    )
    friend_counts = with_totals(
        users.select("id"),
        {"friend_count": symmetrize_edges(edges).selectExpr(USER_PAIR_COLUMNS[0], "1")},
    )
    return friend_counts.join(connected_components(edges), "id", "left").selectExpr(
        "id AS nutzer_id",
        "coalesce(component, id) AS circle_id",
        "coalesce(size, 1) AS circle_size",
        "friend_count",
    )


def suggest_friends(
    friendships: DataFrame,
    count: int = 3,
    hub_degree: int = HUB_DEGREE,
    hubs_per_user: int = HUBS_PER_USER,
) -> DataFrame:
    """Return each user's top ``count`` candidates by mutual friend count, breaking ties by smallest id.

    Candidates who already have a friendship row with the user, in any status, are excluded. The result is exact;
    ``hub_degree`` and ``hubs_per_user`` only affect the execution strategy.
    """
    friendships = materialize(friendships.select(*USER_PAIR_COLUMNS, "zustand"))
    existing_pairs = symmetrize_edges(friendships.select(*USER_PAIR_COLUMNS)).toDF(
        "user", "candidate"
    )
    edges = symmetrize_edges(
        friendships.filter(col("zustand") == ACCEPTED).select(*USER_PAIR_COLUMNS)
    ).toDF("user", "friend")

    def score_new_pairs(paths: DataFrame) -> DataFrame:
        mutual_counts = (
            paths.filter("user <> candidate")
            .groupBy("user", "candidate")
            .agg(F.count("friend").alias("common"))
        )
        return mutual_counts.join(existing_pairs, ["user", "candidate"], "left_anti")

    def build_two_hop_paths(first_hops: DataFrame) -> DataFrame:
        return lookup_join(
            first_hops, edges.toDF("candidate", "friend"), "friend", "inner"
        )

    hubs = (
        edges.groupBy("friend")
        .agg(F.count("*").alias("degree"))
        .filter(col("degree") > hub_degree)
    )
    if hubs.isEmpty():
        scored_pairs = score_new_pairs(build_two_hop_paths(edges))
    else:
        hub_edges = materialize(lookup_join(edges, hubs, "friend", "inner"))
        exceeds_hub_limit = expr(
            f"count(*) > least({hubs_per_user}, log2(sum(degree))) AS too_many"
        )
        fallback_users = (
            hub_edges.groupBy("user").agg(exceeds_hub_limit).filter("too_many")
        )
        fallback_edges, indexable_edges = (
            lookup_join(hub_edges, fallback_users, "user", how)
            for how in ("left_semi", "left_anti")
        )
        non_hub_paths = build_two_hop_paths(
            edges.join(hub_edges, ["user", "friend"], "left_anti")
        )
        fallback_pairs = symmetrize_edges(
            build_two_hop_paths(fallback_edges).select("user", "candidate")
        )
        candidate_paths = union_all(
            [
                non_hub_paths,
                fallback_pairs,
                find_hub_candidates(indexable_edges, existing_pairs, count),
            ],
            fill_missing=True,
        )
        scored_pairs = _with_common_hubs(
            materialize(score_new_pairs(candidate_paths)), hub_edges, edges
        )

    top_candidates = top_per_group(
        scored_pairs, ["user"], [desc("common"), "candidate"], count
    )
    return top_candidates.selectExpr(
        "user AS nutzer_id",
        "place",
        "candidate AS candidate_id",
        "common AS common_friends",
    )


def find_hub_candidates(
    hub_edges: DataFrame, existing_pairs: DataFrame, count: int
) -> DataFrame:
    """Return (user, candidate) pairs from ``hub_edges`` that could rank in the top ``count`` on shared hubs alone.

    Builds an inverted index from each hub subset to its users, sorted by id. In the posting list for exactly the hubs
    a pair shares, everyone ahead of the candidate shares at least as many hubs with the user. Only a prefix of each
    list is therefore needed: ``count`` entries plus the user's existing connections. Once a list is that long, lists
    for smaller subsets can be skipped.
    """
    postings = (
        hub_edges.groupBy("user")
        .agg(sort_array(collect_set("friend")).alias("hubs"))
        .withColumn(
            "choice", expr("explode(sequence(1, shiftleft(1, size(hubs)) - 1))")
        )
        .selectExpr(
            "user", "filter(hubs, (hub, index) -> bit_get(choice, index) = 1) AS shared"
        )
    )
    postings = materialize(postings)
    ranked_postings = with_running_total(
        postings.toDF("candidate", "shared"), ["shared"], ["candidate"], lit(1), "rank"
    )

    # Page sizes double, so a list prefix can be fetched with an equi-join on just a few keys.
    prefix_lengths = existing_pairs.groupBy("user").agg(
        (F.count("*") + count + 1).alias("depth")
    )
    pages = explode(sequence(lit(1), length(F.bin("depth"))))
    list_lengths = postings.groupBy("shared").count().filter("count > 1")
    shared_subsets = materialize(
        lookup_join(postings, list_lengths, "shared", "inner").join(
            prefix_lengths, "user"
        )
    )
    min_subset_sizes = shared_subsets.groupBy("user").agg(
        expr("max(if(count >= depth, size(shared), 0)) AS enough")
    )
    probes = (
        shared_subsets.join(min_subset_sizes, "user")
        .filter("size(shared) >= enough")
        .withColumn("page", pages)
    )
    prefix_postings = lookup_join(
        probes,
        ranked_postings.withColumn("page", length(F.bin("rank"))),
        ["shared", "page"],
        "inner",
    )
    return prefix_postings.filter("rank <= depth").select("user", "candidate")


def _with_common_hubs(
    scored_pairs: DataFrame, hub_edges: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add the number of hubs shared by the user and the candidate to each pair's ``common`` count."""
    probes = lookup_join(
        scored_pairs.drop("common"), hub_edges.select("user", "friend"), "user", "inner"
    )
    common_hubs = probes.join(
        edges.toDF("candidate", "friend"), ["candidate", "friend"], "left_semi"
    )
    partial_counts = scored_pairs.unionByName(
        common_hubs.selectExpr("user", "candidate", "1 AS common")
    )
    return partial_counts.groupBy("user", "candidate").agg(
        F.sum("common").alias("common")
    )
