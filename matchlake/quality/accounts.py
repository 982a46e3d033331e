"""Account-level quality checks: pending requests, duplicate accounts and samples for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    forall,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from matchlake.functions.contact import email_key, nullify_placeholder_phone
from matchlake.functions.rules import matching_condition_names, row_key
from matchlake.functions.text import normalize_text
from matchlake.model import PICTURES
from matchlake.operators.graph import connected_components, build_star_edges
from matchlake.operators.integrity import check_faults
from matchlake.operators.joins import lookup_join
from matchlake.operators.windows import top_per_group
from matchlake.plans.pictures import to_picture_rows
from matchlake.sources.requests import select_deliveries, deduplicate_requests


def find_multiple_profile_pictures(requests: DataFrame) -> DataFrame:
    """Return the emails for which more than one profile picture was submitted."""
    pictures = deduplicate_requests(
        to_picture_rows(requests).select("request_id", "email", "ist_profilbild")
    )
    is_profile = col("ist_profilbild")
    picture_counts = pictures.groupBy(email_key("email").alias("email")).agg(
        count_if(is_profile).alias("profile_pictures"),
        count_if(~is_profile).alias("other_pictures"),
        F.min(when(is_profile, col("request_id"))).alias("first_request_id"),
    )
    return picture_counts.filter("email IS NOT NULL AND profile_pictures > 1")


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return (rule, row_key) for requests that would violate a check constraint, whether or not their users exist."""
    picture_violations = to_picture_rows(requests).select(
        "request_id",
        explode(matching_condition_names(check_faults(PICTURES))).alias("rule"),
    )
    self_friendships = select_deliveries(requests, "friend").filter(
        email_key("email") == email_key("friend_email")
    )
    violations = picture_violations.unionByName(
        self_friendships.select("request_id", lit("self_friendship").alias("rule"))
    )
    return violations.distinct().select(
        "rule", row_key(["request_id"]).alias("row_key")
    )


def find_duplicate_clusters(users: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email, phone number, or name and birth date."""
    surname = normalize_text("nachname")
    first_name = normalize_text("vorname")
    match_keys = [
        array(lit("email"), email_key("email")),
        array(lit("phone"), nullify_placeholder_phone(normalize_text("telefonnummer"))),
        array(lit("person"), surname, first_name, col("geburtsdatum").cast("string")),
    ]
    user_keys = users.select("id", explode(array(*match_keys)).alias("key")).filter(
        forall("key", isnotnull)
    )
    return connected_components(build_star_edges(user_keys)).toDF(
        "nutzer_id", "cluster_id", "cluster_size"
    )


def sample_per_gender(users: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to ``sample_size`` users per gender id. Sampling hashes the user ids, so it is independent of row order."""
    population = users.select("geschlecht_id", col("id").alias("nutzer_id"), "email")
    sampled = top_per_group(
        population,
        ["geschlecht_id"],
        [xxhash64(lit(seed), "nutzer_id"), "nutzer_id"],
        sample_size,
    )
    group_sizes = users.groupBy("geschlecht_id").agg(count("*").alias("group_size"))
    return lookup_join(sampled, group_sizes, "geschlecht_id", match_nulls=True).select(
        "geschlecht_id",
        col("place").alias("draw_no"),
        "nutzer_id",
        "email",
        "group_size",
    )
