"""Schema and helpers for user requests: friendships, pictures, corrections, exports and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

REQUEST_SCHEMA = """
    request_id bigint, kind string, email string, requested_at timestamp,
    friend_email string, friend_status string, responded_at timestamp,
    picture_bytes binary, picture_link string, is_profile boolean,
    correction struct<
        nachname: string, vorname: string, geburtsdatum: date, telefonnummer: string,
        strasse: string, hausnummer: string, plz: string, ort: string, geschlecht: string>
"""

# Payload columns specific to each request kind.
PAYLOAD_COLUMNS = {
    "friend": ("friend_email", "friend_status", "responded_at"),
    "picture": ("picture_bytes", "picture_link", "is_profile"),
    "rectify": ("correction",),
    "export": (),
    "erase": (),
}


def select_deliveries(requests_df: DataFrame, kind: str) -> DataFrame:
    """Select requests of the given kind with their payload columns. Duplicate deliveries are kept."""
    return requests_df.filter(col("kind") == kind).select(
        "request_id", "email", "requested_at", *PAYLOAD_COLUMNS[kind]
    )


def deduplicate_requests(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Deliveries of the same request are identical, so any one can be kept."""
    return deliveries_df.dropDuplicates(["request_id"])


def get_unique_requests(requests_df: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated requests of the given kind."""
    return deduplicate_requests(select_deliveries(requests_df, kind))
