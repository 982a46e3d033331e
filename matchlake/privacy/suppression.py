"""Suppression list that excludes erased data subjects from later loads.

Each entry is the HMAC-SHA-256 of an email key. Without the secret key, the list neither reveals an email nor confirms
a guessed one. The list is created by the first erasure on a store opened with a ``suppression_key``. From then on,
every job that ingests emails fails without that key. The key appears in the query plan, so the event logs of these
jobs must be protected like the key itself.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    unhex,
)

from matchlake.errors import KeyMismatchError
from matchlake.functions.contact import email_key
from matchlake.model import Tables
from matchlake.operators.frames import evaluate_once
from matchlake.operators.joins import (
    lookup_join,
    materialize_for_join,
    measured,
    prefilter,
)
from matchlake.operators.merge import filter_new_keys
from matchlake.operators.number_index import NumberIndex
from matchlake.storage.store import Draft, Progress, Store

SUPPRESSION_LIST = "suppression_list"
SUPPRESSED_RECORDS = "suppressed_records"
KEY_CHECK_MARK = "suppression key check"
MIN_KEY_BYTES = 16

_HASH_BLOCK_BYTES = 64
# Columns that locate a suppressed record or element in its source.
_POSITION_COLUMNS = {
    "seq": "bigint",
    "request_id": "bigint",
    "kind": "string",
    "pos": "int",
}


def get_suppression_key(draft: Draft) -> bytes | None:
    """Return the store's suppression key, or None if the store has no suppression list.

    Raises ``KeyMismatchError`` if the key is missing or wrong.
    """
    key = draft.store.suppression_key
    if KEY_CHECK_MARK not in draft.progress:
        return None
    if key is None or _key_check_value(key) != draft.progress[KEY_CHECK_MARK]:
        raise KeyMismatchError("the key of the suppression list is missing or wrong")
    return key


def begin_load(target: Store) -> Draft:
    """Begin a draft for a job that ingests emails, validating the suppression key before any data is read."""
    draft = target.begin()
    get_suppression_key(draft)
    return draft


def extend_suppression_list(draft: Draft, emails: DataFrame) -> bytes | None:
    """Add a single-column DataFrame of emails to the suppression list, creating the list if needed.

    Returns the suppression key, or None if the store has neither a key nor a list.
    """
    if draft.store.suppression_key is not None:
        draft.progress.setdefault(
            KEY_CHECK_MARK, _key_check_value(draft.store.suppression_key)
        )
    if key := get_suppression_key(draft):
        _add_entries(
            draft,
            emails.toDF("email")
            .select(hmac_sha256(email_key("email"), key).alias("entry"))
            .dropna(),
        )
    return key


def merge_suppression_list(draft: Draft, progress: Progress, tables: Tables) -> None:
    """Merge in the suppression list of another store or a backup, if it has one. Entries are never removed."""
    if KEY_CHECK_MARK in progress:
        if (
            draft.progress.setdefault(KEY_CHECK_MARK, progress[KEY_CHECK_MARK])
            != progress[KEY_CHECK_MARK]
        ):
            raise KeyMismatchError("the two suppression lists have different keys")
        _add_entries(draft, tables[SUPPRESSION_LIST])


def find_suppressed_rows(rows: DataFrame, tables: Tables, key: bytes) -> DataFrame:
    """Return the rows whose ``email_key`` is on the suppression list in ``tables``, shuffling very few other rows."""
    entries = tables[SUPPRESSION_LIST]
    hashed = evaluate_once(rows, "entry", hmac_sha256(col("email_key"), key))
    # Prevent Spark from moving the exact join, and its shuffle, ahead of the Bloom filter.
    candidates = evaluate_once(prefilter(entries)(hashed), "entry", col("entry"))
    return lookup_join(candidates, entries, "entry", "left_semi").select(*rows.columns)


def drop_suppressed_rows(
    draft: Draft,
    rows: DataFrame,
    source: str,
    row_numbering: tuple[str, int] | None = None,
    **columns_by_role: str,
) -> DataFrame:
    """Filter the materialized ``rows``, dropping those with a suppressed email in any of ``columns_by_role``.

    Dropped rows are reported in ``SUPPRESSED_RECORDS`` with their source, position and first matching role.
    ``row_numbering`` is a (row number column, row count) pair. If it is given and the ``NumberIndex`` fits its size limit,
    the list is searched only once, however often the result is read, and very few retained rows are shuffled.
    """
    if (key := get_suppression_key(draft)) is None:
        return rows
    flagged = (
        _flag_suppressed_by_number(rows, columns_by_role, draft, key, *row_numbering)
        if row_numbering
        else _flag_suppressed(rows, columns_by_role, draft, key)
    )
    role = col("_role")
    position_columns = [
        expr(f"cast({name if name in rows.columns else 'NULL'} AS {dtype}) {name}")
        for name, dtype in _POSITION_COLUMNS.items()
    ]
    suppressed = flagged.filter(role.isNotNull())
    draft.report(
        SUPPRESSED_RECORDS,
        suppressed.select(
            lit(source).alias("source"), *position_columns, role.alias("role")
        ),
    )
    return flagged.filter(role.isNull()).select(*rows.columns)


def hmac_sha256(text: Column, key: bytes) -> Column:
    """Compute the HMAC-SHA-256 (RFC 2104) of a string column as binary. Null input returns null."""
    padded_key = (
        key if len(key) <= _HASH_BLOCK_BYTES else hashlib.sha256(key).digest()
    ).ljust(_HASH_BLOCK_BYTES, b"\0")
    digest = text.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _flag_suppressed(
    rows: DataFrame, columns_by_role: Mapping[str, str], tables: Tables, key: bytes
) -> DataFrame:
    """Add a ``_role`` column with the first role whose email is suppressed, or null if there is none."""
    email_keys = rows.select(
        explode(array(*map(email_key, columns_by_role.values()))).alias("email_key")
    ).distinct()
    suppressed_keys = materialize_for_join(
        find_suppressed_rows(email_keys, tables, key)
    )
    for role, column in columns_by_role.items():
        role_lookup = suppressed_keys.toDF("_key").withColumn(f"_{role}", lit(role))
        rows = lookup_join(
            rows.withColumn("_key", email_key(column)), role_lookup, "_key"
        )
    return rows.withColumn("_role", coalesce(*(f"_{role}" for role in columns_by_role)))


def _flag_suppressed_by_number(
    rows: DataFrame,
    columns_by_role: Mapping[str, str],
    tables: Tables,
    key: bytes,
    number: str,
    count: int,
) -> DataFrame:
    """Like ``_flag_suppressed`` for ``count`` numbered rows, but look up flags by row number to avoid rereading emails."""
    email_keys = rows.select(
        number,
        posexplode(array(*map(email_key, columns_by_role.values()))).alias(
            "_rank", "email_key"
        ),
    )
    matches = (
        find_suppressed_rows(email_keys, tables, key)
        .groupBy(number)
        .agg(F.min("_rank").cast("tinyint").alias("_rank"))
    )
    if (index := NumberIndex.of(matches, count)) is None:
        return _flag_suppressed(rows, columns_by_role, tables, key)
    return index.attach(rows, "left").withColumn(
        "_role", get(lit([*columns_by_role]), "_rank")
    )


def _add_entries(draft: Draft, entries: DataFrame) -> None:
    list_exists = SUPPRESSION_LIST in draft
    new_entries, size = measured(
        (
            filter_new_keys(entries, draft[SUPPRESSION_LIST], ["entry"])
            if list_exists
            else entries
        ).distinct()
    )
    if size.rows or not list_exists:
        draft.append(SUPPRESSION_LIST, new_entries)


def _key_check_value(key: bytes) -> str:
    """Compute the key check value. Its message is uppercase, unlike any email key, so it cannot match a list entry."""
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"a suppression key has at least {MIN_KEY_BYTES} bytes")
    return hmac.digest(key, KEY_CHECK_MARK.upper().encode(), "sha256").hex()
