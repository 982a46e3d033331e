"""Segment users by hobby similarity, using k-means on L2-normalized hobby vectors."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    size,
    sort_array,
)

from matchlake.concurrency import run_concurrently
from matchlake.model import Tables
from matchlake.operators.frames import empty_frame
from matchlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    filter_existing_parents,
)
from matchlake.storage.scratch import materialize

# k-means converges to a local optimum that depends on initialization, so keep the best of several runs.
NUM_INITIALIZATIONS = 4


def segment_users(tables: Tables, segments: int = 8) -> DataFrame:
    """Return the ``segment`` and the squared ``distance`` to its centroid for each user with hobbies."""
    user_hobbies = filter_existing_parents(
        filter_existing_parents(tables["nutzer_hobby"], tables["nutzer"], "nutzer_id"),
        tables["hobby"],
        "hobby_id",
    )
    hobby_set = sort_array(collect_set(col("hobby_id").cast("string")))
    users = materialize(
        user_hobbies.groupBy("nutzer_id").agg(hobby_set.alias("hobbies"))
    )
    if users.isEmpty():
        return empty_frame(
            users.sparkSession,
            "nutzer_id bigint, hobby_count bigint, segment int, distance double",
        )

    hobby_sets = materialize(
        users.groupBy("hobbies").agg(
            F.min("nutzer_id").alias("set_id"), count("*").alias("users")
        )
    )
    return lookup_join(
        users,
        _compute_centroid_distances(_cluster_hobby_sets(hobby_sets, segments)),
        "hobbies",
    ).select(
        "nutzer_id",
        size("hobbies").cast("bigint").alias("hobby_count"),
        "segment",
        "distance",
    )


def _cluster_hobby_sets(hobby_sets: DataFrame, segments: int) -> DataFrame:
    """Cluster the distinct hobby sets, weighted by user count, and add their ``segment``."""
    vocab_size = hobby_sets.select(explode("hobbies")).distinct().count()
    count_vectors = (
        CountVectorizer(inputCol="hobbies", outputCol="has", vocabSize=vocab_size)
        .fit(hobby_sets)
        .transform(hobby_sets)
    )
    vectors = Normalizer(inputCol="has", outputCol="features").transform(count_vectors)
    estimators = [
        KMeans(k=segments, weightCol="users", predictionCol="segment", seed=seed)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        hobby_sets.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return materialize(
        best_model.transform(vectors).select(*hobby_sets.columns, "segment")
    )


def _compute_centroid_distances(hobby_sets: DataFrame) -> DataFrame:
    """Return (hobbies, segment, distance) using |x - m|^2 = 1 - 2 x.m + |m|^2, where m is the exact segment centroid."""
    entries = hobby_sets.selectExpr(
        "*", "explode(hobbies) AS hobby", "1 / sqrt(size(hobbies)) AS value"
    )
    weighted_sums = entries.groupBy("segment", "hobby").agg(
        expr("sum(value * users) AS total")
    )
    segment_sizes = hobby_sets.groupBy("segment").agg(F.sum("users").alias("members"))
    centroids = materialize(
        lookup_join(weighted_sums, segment_sizes, "segment").selectExpr(
            "segment", "hobby", "total / members AS mean"
        )
    )
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean * mean) AS squared_length")
    )
    joined = lookup_join(entries, broadcast_if_small(centroids), ["segment", "hobby"])
    dot_products = joined.groupBy("set_id").agg(expr("sum(value * mean) AS product"))
    return lookup_join(
        hobby_sets.join(dot_products, "set_id"),
        broadcast_if_small(squared_norms),
        "segment",
    ).selectExpr(
        "hobbies",
        "segment",
        "greatest(1 - 2 * product + squared_length, 0) AS distance",
    )
