"""Iterative graph algorithms on edge tables. Every iteration is materialized to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from matchlake.operators.frames import union_all
from matchlake.operators.joins import broadcast_if_small, lookup_join
from matchlake.storage.scratch import materialize, materialize_to_parquet

EDGES_PER_CHUNK = 10_000


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return each edge of a two-column DataFrame in both directions."""
    src, dst = edges_df.columns
    return edges_df.selectExpr(
        f"stack(2, {src}, {dst}, {dst}, {src}) AS ({src}, {dst})"
    )


def build_star_edges(keyed_df: DataFrame, having: str = "true") -> DataFrame:
    """Build edges that connect all ids sharing a non-null key, given (id, key) rows.

    Each id is linked to the minimum id for its key, which takes one edge per row instead of one per pair. A key
    produces edges only if its rows satisfy the SQL aggregate condition ``having``.
    """
    keys_df = keyed_df.groupBy("key").agg(
        F.min("id").alias("first_id"), expr(f"min(id) < max(id) AND {having} AS links")
    )
    joined_df = lookup_join(
        keyed_df,
        broadcast_if_small(materialize(keys_df.filter("links"))),
        "key",
        "inner",
    )
    return joined_df.filter("id <> first_id").select("id", "first_id")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (id, component, size) for each node connected to another in a two-column edge DataFrame.

    ``component`` is the minimum id in the component. The algorithm alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
    increases, and long chains shrink geometrically.
    """
    links_df = edges_df.toDF("one", "other").filter("one <> other")
    links_df = materialize_to_parquet(
        links_df.selectExpr("greatest(one, other) AS id", "least(one, other) AS lower")
    )
    converged = False
    while not converged:
        links_df = materialize_to_parquet(_small_star(_large_star(links_df)))
        converged = links_df.filter("moved").isEmpty()

    sizes_df = links_df.groupBy("lower").agg((count("*") + 1).alias("size"))
    members_df = union_all(
        [
            lookup_join(links_df.drop("moved"), sizes_df, "lower"),
            sizes_df.withColumn("id", col("lower")),
        ]
    )
    return members_df.select("id", col("lower").alias("component"), "size")


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    iterations: int,
    damping: float,
    edges_per_chunk: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Compute PageRank as (id, score) for ``nodes_df``, given two-column edges between those nodes. Scores sum to 1.

    Edges are grouped once into bounded adjacency lists and cached, so only the scores are shuffled in
    each iteration. The score of a dangling node (one without outgoing edges) is redistributed across all nodes.
    """
    edges_df = edges_df.toDF("id", "target")
    out_degrees_df = edges_df.groupBy("id").agg(count("*").alias("degree"))
    nodes_df = materialize(nodes_df.select("id").join(out_degrees_df, "id", "left"))
    node_count = max(nodes_df.count(), 1)

    chunk_count = ceil(col("degree") / edges_per_chunk)
    chunked_df = lookup_join(edges_df, nodes_df, "id").withColumn(
        "chunk", pmod(xxhash64("target"), chunk_count)
    )
    adjacency_df = (
        chunked_df.groupBy("id", "chunk")
        .agg(collect_list("target").alias("targets"))
        .persist()
    )
    try:
        scores_df = nodes_df.withColumn("score", lit(1 / node_count))
        for _ in range(iterations):
            source_scores_df = scores_df.withColumn(
                "chunk", explode(sequence(lit(0), chunk_count - 1))
            )
            contributions_df = adjacency_df.join(
                source_scores_df, ["id", "chunk"]
            ).selectExpr("explode(targets) AS id", "score / degree AS share")
            dangling_mass = (
                scores_df.filter("degree IS NULL")
                .agg(zeroifnull(F.sum("score")))
                .scalar()
            )
            inflow_df = (
                union_all([nodes_df, contributions_df], fill_missing=True)
                .groupBy("id")
                .agg(
                    F.max("degree").alias("degree"),
                    zeroifnull(F.sum("share")).alias("inflow"),
                )
            )
            score = (1 - damping) / node_count + damping * (
                col("inflow") + dangling_mass / node_count
            )
            scores_df = materialize(
                inflow_df.select("id", "degree", score.alias("score"))
            )
    finally:
        adjacency_df.unpersist()
    return scores_df.select("id", "score")


def _lowest_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("id").agg(F.min("lower").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the lowest neighbour of its lower endpoint."""
    joined_df = lookup_join(
        edges_df.select("id", "lower"), _lowest_neighbours(edges_df), {"lower": "id"}
    )
    return joined_df.selectExpr(
        "id", "coalesce(lowest, lower) AS lower", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its lowest neighbour, and connect its other lower neighbours to that neighbour."""
    rewired_df = lookup_join(edges_df, _lowest_neighbours(edges_df), "id").selectExpr(
        "if(lower = lowest, id, lower) AS id",
        "lowest AS lower",
        "moved OR lower <> lowest AS moved",
    )
    return rewired_df.groupBy("id", "lower").agg(F.max("moved").alias("moved"))
