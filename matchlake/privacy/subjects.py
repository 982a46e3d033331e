"""Resolve requests to their data subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.contact import email_key
from matchlake.operators.joins import lookup_join
from matchlake.sources.requests import select_deliveries


def get_requesters(requests: DataFrame, kind: str) -> DataFrame:
    """Return the lowest request id and earliest request time for each ``email_key`` with a request of this kind."""
    return (
        select_deliveries(requests, kind)
        .groupBy(email_key("email").alias("email_key"))
        .agg(
            F.min("request_id").alias("request_id"),
            F.min("requested_at").alias("requested_at"),
        )
        .filter("email_key IS NOT NULL")
    )


def get_data_subjects(users: DataFrame, requests: DataFrame, kind: str) -> DataFrame:
    """Return the users who made a request of this kind, with the columns from ``get_requesters``.

    Data subject rights apply to the person, so a request covers every account that shares the email key.
    """
    return lookup_join(
        users.withColumn("email_key", email_key("email")),
        get_requesters(requests, kind),
        "email_key",
        "inner",
    )
