"""Emit a match as soon as two users have liked each other."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when
from pyspark.sql.streaming import StreamingQuery

from matchlake.functions.times import duration_to_micros, micros_between
from matchlake.operators.joins import prefilter
from matchlake.operators.keys import USER_PAIR_COLUMNS, unordered_pair
from matchlake.operators.merge import filter_new_keys
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Draft, Store
from matchlake.streaming.batches import commit_batches

MATCHES = "matches"
RETURN_PERIOD = timedelta(days=7)


def announce_matches(
    likes: DataFrame,
    target: Store,
    period: timedelta = RETURN_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each user pair whose mutual likes are at most ``period`` apart to ``MATCHES``, exactly once.

    Either like may arrive arbitrarily late, so the state store retains two timestamps per pair indefinitely.
    Use Spark's RocksDB state store, as configured in ``get_session``.
    """
    event_time = col("zeitstempel")
    is_from_first_user = col("liker_id") < col("liked_nutzer_id")
    pairs = (
        likes.filter("liker_id <> liked_nutzer_id AND zeitstempel IS NOT NULL")
        .groupBy(*unordered_pair("liker_id", "liked_nutzer_id"))
        .agg(
            F.min(when(is_from_first_user, event_time)).alias("time_1"),
            F.min(when(~is_from_first_user, event_time)).alias("time_2"),
        )
    )
    matches = pairs.filter(
        F.abs(micros_between("time_1", "time_2")) <= duration_to_micros(period)
    ).select(
        *USER_PAIR_COLUMNS,
        least("time_1", "time_2").alias("first_at"),
        greatest("time_1", "time_2").alias("matched_at"),
    )
    return commit_batches(
        matches, target, "announce_matches", _stage_new_matches, interval
    )


def _stage_new_matches(draft: Draft, batch: DataFrame) -> None:
    """Stage matches, deduplicating against existing ones because a redelivered like re-emits its pair."""
    matches = materialize(batch)
    if MATCHES in draft:
        matches = filter_new_keys(
            matches,
            draft[MATCHES].transform(prefilter(matches.select(*USER_PAIR_COLUMNS))),
            USER_PAIR_COLUMNS,
        )
    draft.append(MATCHES, matches.hint("rebalance"))
