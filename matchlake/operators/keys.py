"""Lookups between natural keys (emails, gender labels, hobby names) and surrogate ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, greatest, least

from matchlake.functions.contact import email_key
from matchlake.operators.frames import evaluate_once
from matchlake.operators.joins import (
    MAX_BROADCAST_BYTES,
    lookup_join,
    measured,
    prefilter,
)
from matchlake.operators.number_index import NumberIndex
from matchlake.operators.salting import heavy_keys, salted_lookup

USER_PAIR_COLUMNS = ("nutzer_id_1", "nutzer_id_2")


def build_user_lookup(users: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return one (email, id) row per key from ``get_account_email_keys``, using the smallest id for duplicates."""
    return (
        get_account_email_keys(users, among)
        .groupBy("email")
        .agg(F.min("id").alias("id"))
        .filter(col("email").isNotNull())
    )


def get_account_email_keys(
    users: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return (email, id) for each account, with the email normalized to its join key.

    If ``among``, a DataFrame of email columns, is given, accounts are prefiltered to those it references, with a few
    possible false positives. The filter runs during the scan, without a shuffle.
    """
    account_keys = users.select(email_key("email").alias("email"), "id")
    if among is not None:
        referenced_emails = among.select(
            explode(array(*among.columns)).alias("email")
        ).distinct()
        filter_keys, size = measured(
            referenced_emails.select(email_key("email").alias("email"))
        )
        account_keys = prefilter(filter_keys, MAX_BROADCAST_BYTES, size)(
            evaluate_once(account_keys, "email", col("email"))
        )
    return account_keys


def resolve_users(
    rows: DataFrame, user_lookup: DataFrame, **email_columns: str
) -> DataFrame:
    """Add one user id column per keyword, e.g. ``from_id="owner_email"``. Unknown emails resolve to null."""
    for id_column, email_column in email_columns.items():
        ids = user_lookup.select("email", col("id").alias(id_column))
        rows = lookup_join(
            rows.withColumn("_key", email_key(email_column)), ids, {"_key": "email"}
        ).drop("_key")
    return rows


def resolve_edges(
    edges: DataFrame,
    count: int,
    users: DataFrame,
    edge_id_column: str,
    per_record_emails: Mapping[str, tuple[str, int]] | None = None,
    **email_columns: str,
) -> DataFrame:
    """Resolve user ids like ``resolve_users`` for ``count`` stored edges whose emails may be arbitrarily skewed.

    The lookup of referenced users is broadcast if it is small enough. Otherwise hot keys are salted.
    ``per_record_emails`` maps each email column that is constant across a record's edges to (record number column,
    record count). These emails are looked up once per record, and the id is joined back to the edges.
    """
    user_lookup, size = measured(
        build_user_lookup(users, among=edges.select(*email_columns.values()))
    )
    if size.bytes <= MAX_BROADCAST_BYTES:
        return resolve_users(edges, broadcast(user_lookup), **email_columns)

    def resolve_with_salting(
        rows: DataFrame, row_id_column: str, id_column: str
    ) -> DataFrame:
        join_key = email_key(email_columns[id_column])
        ids = user_lookup.toDF("_key", id_column)
        hot_keys = heavy_keys(edges, join_key, count)
        return salted_lookup(
            rows.withColumn("_key", join_key), ids, "_key", hot_keys, row_id_column
        ).drop("_key")

    resolved = edges
    for id_column, email_column in email_columns.items():
        if per_record_emails and email_column in per_record_emails:
            record_column, record_count = per_record_emails[email_column]
            ids = resolve_with_salting(
                edges.select(record_column, email_column).distinct(),
                record_column,
                id_column,
            ).drop(email_column)
            index = NumberIndex.of(ids, record_count)
            resolved = (
                index.attach(resolved)
                if index
                else lookup_join(resolved, ids, record_column)
            )
        else:
            resolved = resolve_with_salting(resolved, edge_id_column, id_column)
    return resolved


def build_label_lookup(dimension: DataFrame) -> DataFrame:
    """Return one (label, id) row per label of a two-column lookup table, using the smallest id for duplicates."""
    return dimension.toDF("id", "label").groupBy("label").agg(F.min("id").alias("id"))


def resolve_label(
    rows: DataFrame, dimension: DataFrame, label_column: str, id_column: str
) -> DataFrame:
    """Add each row's label id by exact match. Null and unknown labels resolve to null."""
    return lookup_join(
        rows,
        build_label_lookup(dimension).withColumnRenamed("id", id_column),
        {label_column: "label"},
    )


def with_label(
    rows: DataFrame, dimension: DataFrame, id_column: str, name: str, how: str = "left"
) -> DataFrame:
    """Add the label for ``id_column`` from a two-column lookup table."""
    return lookup_join(rows, dimension.toDF("id", name), {id_column: "id"}, how)


def with_email(
    rows: DataFrame, users: DataFrame, id_column: str, name: str = "email"
) -> DataFrame:
    """Inner join to ``users`` on ``id_column`` and add each user's email as stored."""
    return with_label(rows, users.select("id", "email"), id_column, name, "inner")


def unordered_pair(one: str, other: str) -> list[Column]:
    """Return two non-null user ids as ``USER_PAIR_COLUMNS``, with the smaller id first."""
    return [
        least(one, other).alias(USER_PAIR_COLUMNS[0]),
        greatest(one, other).alias(USER_PAIR_COLUMNS[1]),
    ]
