"""Partition expressions for growing datasets, so that a small batch reads only the affected partitions.

Each is a SQL expression of type bigint with bounded cardinality.
"""

from __future__ import annotations

from matchlake.functions.times import SECONDS_PER_DAY

KEY_BUCKETS = 32
PERIOD_DAYS = 30


def by_key(column: str, num_buckets: int = KEY_BUCKETS) -> str:
    """Partition by key hash. Effective when a batch has fewer distinct keys than ``num_buckets``."""
    return f"pmod(xxhash64({column}), {num_buckets})"


def by_time(column: str, days: int = PERIOD_DAYS) -> str:
    """Partition timestamps into periods of whole UTC days. Effective for any batch size if most rows are recent."""
    return f"floor(unix_seconds({column}) / {days * SECONDS_PER_DAY})"


def by_date(column: str, days: int = PERIOD_DAYS) -> str:
    """Partition dates into the same periods as ``by_time``."""
    return f"floor(unix_date({column}) / {days})"
