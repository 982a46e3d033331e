"""Join helpers for skewed tables, where one id, or null, may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from matchlake.operators.bloom import BloomFilter
from matchlake.operators.frames import union_all
from matchlake.storage.scratch import materialize
from matchlake.storage.tally import WriteMetrics

MAX_BROADCAST_BYTES = 16 * 1024 * 1024


class SizeEstimate(NamedTuple):
    """A DataFrame's row count and approximate in-memory size in bytes."""

    rows: int
    bytes: int

    @classmethod
    def of_numbers(cls, df: DataFrame, rows: int) -> SizeEstimate:
        """Estimate the size of a DataFrame with only fixed-width columns from its row count."""
        return cls(rows, rows * _fixed_bytes(df))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` so that adaptive query execution (AQE) can split a hot key across tasks.

    ``on`` names the join keys common to both sides, or maps columns of ``rows`` to those of ``lookup_df``. The
    result has the columns of ``rows`` and the non-key columns of ``lookup_df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream of the
    join relies on its partitioning. A ``groupBy`` on the same key, before or after, silently prevents the split.
    Null-safe equality avoids this by shuffling on a derived key that no such ``groupBy`` shares.
    """
    if isinstance(on, str):
        on = [on]
    join_keys = on if isinstance(on, Mapping) else {column: column for column in on}
    if not match_nulls:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{column}` IS NOT NULL" for column in join_keys.values())
        )
    aliases = {column: f"_lookup_{column}" for column in join_keys.values()}
    condition = " AND ".join(
        f"`{left_key}` <=> `{aliases[right_key]}`"
        for left_key, right_key in join_keys.items()
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def filter_existing_parents(
    rows: DataFrame, parent_df: DataFrame, *columns: str
) -> DataFrame:
    """Keep the rows where every column in ``columns`` references an existing ``id`` in ``parent_df``."""
    for column in columns:
        rows = lookup_join(rows, parent_df.select("id"), {column: "id"}, "left_semi")
    return rows


def with_totals(parent_df: DataFrame, amounts: Mapping[str, DataFrame]) -> DataFrame:
    """Add a column for each (id, amount) DataFrame in ``amounts`` with its sum per ``id``, defaulting to 0.

    All DataFrames are summed in one aggregation and joined once.
    """
    combined_df = union_all(
        (df.toDF("id", name) for name, df in amounts.items()), fill_missing=True
    )
    totals_df = combined_df.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    return parent_df.join(totals_df, "id", "left").fillna(0, list(amounts))


def broadcast_if_small(
    df: DataFrame,
    max_bytes: int = MAX_BROADCAST_BYTES,
    size: SizeEstimate | None = None,
) -> DataFrame:
    """Add a broadcast hint to a DataFrame without nested columns if it fits within ``max_bytes``.

    Spark estimates a filtered or checkpointed DataFrame to be as large as its source tables, and would shuffle
    the other side of the join before learning the actual size. An oversized DataFrame falls back to that shuffle.
    If ``size`` is omitted, estimating it evaluates the DataFrame, so use ``materialize_for_join`` for an expensive one.
    """
    return broadcast(df) if (size or _estimate_size(df)).bytes <= max_bytes else df


def measured(rows: DataFrame) -> tuple[DataFrame, SizeEstimate]:
    """Materialize a DataFrame and return it with a size estimate collected during the write."""
    metrics = WriteMetrics(**size_aggregates(rows))
    return materialize(rows, metrics), SizeEstimate(**metrics.figures)


def materialize_for_join(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a DataFrame without nested columns, and add a broadcast hint if it fits within ``max_bytes``."""
    materialized_df, size = measured(rows)
    return broadcast_if_small(materialized_df, max_bytes, size)


def prefilter(
    keys: DataFrame,
    max_bytes: int = MAX_BROADCAST_BYTES,
    size: SizeEstimate | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops stored rows at scan time if they cannot match the materialized ``keys``.

    This lets a batch join a large table without shuffling the whole table. Key sets over ``max_bytes`` are broadcast
    as a Bloom filter, which allows some false positives. If there are too many keys even for that, all rows are kept.
    """
    size = size or _estimate_size(keys)
    if size.bytes <= max_bytes:
        return lambda stored_df: stored_df.join(
            broadcast(keys), keys.columns, "left_semi"
        )
    bloom_filter = BloomFilter.of(keys, size.rows)
    return bloom_filter.passing if bloom_filter else lambda stored_df: stored_df


def filter_by_keys(
    stored_df: DataFrame,
    keys: DataFrame,
    size: SizeEstimate,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Apply an exact semi-join against the ``keys`` returned by ``measured``, shuffling very few non-matching rows."""
    if size.bytes <= max_bytes:
        return lookup_join(stored_df, broadcast(keys), keys.columns, "left_semi")
    return lookup_join(
        prefilter(keys, max_bytes, size)(stored_df), keys, keys.columns, "left_semi"
    )


def size_aggregates(df: DataFrame) -> dict[str, Column]:
    """Return the aggregate expressions that compute the fields of a DataFrame's ``SizeEstimate``."""
    length_exprs = [
        f"zeroifnull(octet_length(`{name}`))"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([f"{_fixed_bytes(df)}L", *length_exprs])
    return {"rows": count("*"), "bytes": expr(f"coalesce(sum({row_bytes}), 0)")}


def _estimate_size(df: DataFrame) -> SizeEstimate:
    return SizeEstimate(*df.agg(*size_aggregates(df).values()).first())


def _fixed_bytes(df: DataFrame) -> int:
    return 8 * (len(df.columns) + 1)
