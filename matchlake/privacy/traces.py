"""Locate personal identifiers in tables and reports. Reports use the column names declared here so erasure finds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    isnotnull,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from matchlake.functions.contact import email_key
from matchlake.functions.rules import any_of
from matchlake.model import MODEL, USERS, get_referencing_keys
from matchlake.operators.joins import lookup_join
from matchlake.sources.hobby_xml import parse_hobby_records

TRACED_COLUMN = "_traced"

# These logs are the audit trail of actions taken for a user. They hold no personal data other than ids and are retained.
ERASURE_LOG, REQUEST_LOG = LOGS_BY_ID = ("erasure_log", "request_log")

USER_ID_COLUMNS = {
    "from_id",
    "to_id",
    *(key.column for _, key in get_referencing_keys(MODEL, USERS.name)),
}
# Datasets whose ``id`` column is a user id.
KEYED_BY_USER = (USERS.name, f"{USERS.name}_quarantine", "rectification_log")
# Columns that hold a whole raw record. If it is unparseable, its first email is assumed to be the owner's.
RECORD_COLUMNS = ("user_xml", "doc_json", "unreadable_json")

_FIRST_EMAIL_PATTERN = r"""(?<![^\s<>"\[\]])[^\s<>"\[\]@]++@[^\s<>"\[\]\\]+"""


def has_identifier_columns(dataset: str, df: DataFrame) -> bool:
    """Return whether a dataset has a column that can hold a user id or an email."""
    return bool(_get_user_id_columns(dataset, df) or _get_email_columns(df))


def flag_subject_rows(
    dataset: str,
    df: DataFrame,
    user_ids: DataFrame,
    email_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``TRACED_COLUMN``, true for rows that reference an ``id`` in ``user_ids`` or an ``email_key`` in ``email_keys``."""
    flagged = (
        parse_hobby_records(df)
        if email_keys is not None and "user_xml" in df.columns
        else df
    )
    lookups = [
        (column, user_ids.select("id")) for column in _get_user_id_columns(dataset, df)
    ]
    if email_keys is not None:
        lookups += [
            (email_key(column), email_keys.select("email_key"))
            for column in _get_email_columns(flagged)
        ]
    for i, (join_key, subject_keys) in enumerate(lookups):
        lookup_df = subject_keys.toDF("_sought").withColumn(f"_found_{i}", lit(True))
        flagged = lookup_join(
            flagged.withColumn("_sought", join_key), lookup_df, "_sought"
        )
    references_subject = any_of(isnotnull(f"_found_{i}") for i in range(len(lookups)))
    return flagged.select(*df.columns, references_subject.alias(TRACED_COLUMN))


def extract_email_keys(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per email in a dataset, with ``extra_columns`` and its ``email_key``."""
    parsed = parse_hobby_records(df) if "user_xml" in df.columns else df
    if not (email_columns := _get_email_columns(parsed)):
        return df.select(*extra_columns, lit("").alias("email_key")).limit(0)
    exploded = parsed.select(
        *extra_columns,
        explode(array(*map(email_key, email_columns))).alias("email_key"),
    )
    return exploded.dropna(subset="email_key")


def has_unparseable_record(df: DataFrame) -> Column:
    """Return a predicate for quarantined rows that hold an unparseable raw record, which could belong to any user."""
    non_null_checks = [
        isnotnull(column) for column in RECORD_COLUMNS if column in df.columns
    ]
    return (
        any_of(non_null_checks) & array_contains("rules", "unreadable")
        if "rules" in df.columns
        else lit(False)
    )


def redact_unparseable_records(df: DataFrame) -> DataFrame:
    """Null out the raw text of unparseable records in a report, keeping their position and violated rules."""
    record_columns = [column for column in RECORD_COLUMNS if column in df.columns]
    return df.withColumns(
        {
            column: when(~has_unparseable_record(df), col(column))
            for column in record_columns
        }
    )


def _get_user_id_columns(dataset: str, df: DataFrame) -> list[Column]:
    columns = df.columns
    id_columns = [
        col(column) for column in columns if _is_user_id_column(dataset, column)
    ]
    if {"table_name", "id"} <= {*columns}:
        id_columns.append(when(col("table_name") == USERS.name, col("id")))
    if {"table_name", "row_key"} <= {*columns}:
        for key_index in (0, -1):
            table_names = [
                table.name
                for table in MODEL.values()
                if _is_user_id_column(table.name, table.primary_key[key_index])
            ]
            key_part = substring_index("row_key", ":", key_index or 1).try_cast(
                "bigint"
            )
            id_columns.append(when(col("table_name").isin(table_names), key_part))
    return id_columns


def _is_user_id_column(dataset: str, column: str) -> bool:
    return column in USER_ID_COLUMNS or (column == "id" and dataset in KEYED_BY_USER)


def _get_email_columns(df: DataFrame) -> list[Column]:
    email_columns = [
        col(column)
        for column in df.columns
        if column == "email" or column.endswith("_email")
    ]
    email_columns += [
        regexp_extract(column, _FIRST_EMAIL_PATTERN, 0)
        for column in RECORD_COLUMNS
        if column in df.columns
    ]
    return [*email_columns, col("doc._id")] if "doc" in df.columns else email_columns
