"""Daily metrics and sessionization over a stream of messages.

Messages are counted no matter how late they arrive, so a watermark could never evict state. State is therefore
kept in time-partitioned store tables, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from matchlake.analytics.conversations import get_message_events
from matchlake.functions.times import (
    SECONDS_PER_DAY,
    duration_to_micros,
    micros_between,
    time_bucket,
    utc_day,
)
from matchlake.model import MESSAGE_KEY, Tables
from matchlake.operators.frames import union_all
from matchlake.operators.keys import USER_PAIR_COLUMNS
from matchlake.operators.merge import filter_new_keys
from matchlake.storage.partitions import by_date, by_time
from matchlake.storage.scratch import materialize
from matchlake.storage.store import Draft, Store
from matchlake.streaming.batches import commit_batches
from matchlake.streaming.upserts import UpsertTable

DAILY_MESSAGES = "daily_messages"
DAILY_METRICS = ("rows_seen", "message_count", "anonymous_count", "sender_count")
SESSIONS = UpsertTable(
    "chat_sessions", (*USER_PAIR_COLUMNS, "started_at"), by_time("started_at")
)
SESSION_GAP = timedelta(minutes=30)

_MAX_SESSION_DURATION_KEY = "microseconds of the longest session"


def count_daily(
    messages: DataFrame, target: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of rows, distinct messages and distinct senders per UTC day in ``DAILY_MESSAGES``."""
    return commit_batches(messages, target, "count_daily", _stage_daily, interval)


def track_sessions(
    messages: DataFrame,
    target: Store,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each user pair's messages, ending a session after more than ``gap`` of inactivity.

    A late message may extend a session or merge two. Read the result with ``get_current_sessions``.
    """
    return commit_batches(
        messages, target, "track_sessions", partial(_stage_sessions, gap=gap), interval
    )


def get_current_sessions(tables: Tables) -> DataFrame:
    """Return the sessions as of the last batch, including open sessions."""
    two_sided = (col("lowest_sender") != col("highest_sender")).alias("two_sided")
    return SESSIONS.read(tables).select(
        *USER_PAIR_COLUMNS, "started_at", "ended_at", "message_count", two_sided
    )


def _stage_daily(draft: Draft, batch: DataFrame) -> None:
    key_columns = list(MESSAGE_KEY.columns)
    timestamped_df = batch.filter("zeitstempel IS NOT NULL")
    key_counts = materialize(
        timestamped_df.groupBy(
            utc_day("zeitstempel").alias("message_day"), *key_columns
        ).count()
    )
    batch_days = [
        day for (day,) in key_counts.select("message_day").distinct().collect()
    ]

    def append_unseen_rows(name: str, df: DataFrame) -> DataFrame:
        """Append rows not seen in earlier batches to the state table ``name`` and return them."""
        if name in draft:
            seen_df = draft.near(name, key_counts).filter(
                col("message_day").isin(batch_days)
            )
            df = materialize(filter_new_keys(df, seen_df, df.columns))
        draft.partition(name, by_date("message_day"))
        draft.append(name, df)
        return df

    new_messages = append_unseen_rows(
        "seen_messages", key_counts.drop("count").dropna()
    )
    new_senders = append_unseen_rows(
        "seen_senders",
        key_counts.select("message_day", "sending_nutzer_id").dropna().distinct(),
    )
    is_anonymous = "sending_nutzer_id IS NULL OR receiving_nutzer_id IS NULL"
    partial_counts = [
        key_counts.selectExpr(
            "message_day",
            "count AS rows_seen",
            f"if({is_anonymous} OR conversation_id IS NULL, count, 0) AS message_count",
            f"if({is_anonymous}, count, 0) AS anonymous_count",
            "0 AS sender_count",
        ),
        new_messages.selectExpr("message_day", "1 AS message_count"),
        new_senders.selectExpr("message_day", "1 AS sender_count"),
    ]
    if DAILY_MESSAGES in draft:
        partial_counts.append(draft[DAILY_MESSAGES])
    grouped_by_day = union_all(partial_counts, fill_missing=True).groupBy("message_day")
    draft.replace(
        DAILY_MESSAGES,
        grouped_by_day.agg(*(F.sum(name).alias(name) for name in DAILY_METRICS)),
    )


def _stage_sessions(draft: Draft, batch: DataFrame, gap: timedelta) -> None:
    message_spans = get_message_events(batch).selectExpr(
        *USER_PAIR_COLUMNS,
        "zeitstempel AS started_at",
        "zeitstempel AS ended_at",
        "1 AS message_count",
        "sender AS lowest_sender",
        "sender AS highest_sender",
    )
    # Messages in the same gap-sized time bucket share a session, so even the busiest pair reduces to one row per bucket.
    spans = materialize(
        _aggregate_spans(
            message_spans.withColumn("part_of", time_bucket("started_at", gap))
        )
    )
    existing_sessions = spans.limit(0)
    max_duration = 0
    if SESSIONS.name in draft:
        stored_max_duration = draft.progress.get(_MAX_SESSION_DURATION_KEY)
        max_duration = (
            _max_duration_micros(draft[SESSIONS.name])
            if stored_max_duration is None
            else stored_max_duration
        )
        existing_sessions = materialize(
            SESSIONS.find(
                draft,
                spans.select(*USER_PAIR_COLUMNS),
                near=_candidate_session_starts(spans, gap, max_duration),
            )
        )
    sessions = materialize(
        _merge_spans_within_gap(spans.unionByName(existing_sessions), gap)
    )
    changed_sessions = filter_new_keys(
        sessions, existing_sessions, [*SESSIONS.key, "message_count"]
    )
    SESSIONS.stage(
        draft,
        changed_sessions,
        removed_keys=filter_new_keys(existing_sessions, sessions, SESSIONS.key),
    )
    draft.progress[_MAX_SESSION_DURATION_KEY] = max(
        max_duration, _max_duration_micros(sessions)
    )


def _max_duration_micros(sessions: DataFrame) -> int:
    return sessions.agg(F.max(micros_between("started_at", "ended_at"))).first()[0] or 0


def _candidate_session_starts(
    spans: DataFrame, gap: timedelta, max_duration_micros: int
) -> DataFrame:
    """Return a ``started_at`` for each UTC day on which a stored session within ``gap`` of a span could have started."""
    bounds = unix_micros("started_at") - duration_to_micros(
        gap
    ) - max_duration_micros, unix_micros("ended_at") + duration_to_micros(gap)
    day_ranges = spans.select(
        [unix_date(utc_day(timestamp_micros(bound))).cast("bigint") for bound in bounds]
    ).distinct()
    days = day_ranges.toDF("first", "last").select(
        explode(sequence("first", "last")).alias("day")
    )
    return days.select(
        timestamp_seconds(col("day") * SECONDS_PER_DAY).alias("started_at")
    )


def _merge_spans_within_gap(spans: DataFrame, gap: timedelta) -> DataFrame:
    pair_window = Window.partitionBy(*USER_PAIR_COLUMNS).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "after_silence",
        micros_between(max_previous_end, "started_at") > duration_to_micros(gap),
    )
    return _aggregate_spans(
        flagged_spans.withColumn("part_of", count_if("after_silence").over(pair_window))
    )


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    """Aggregate to one span per user pair and ``part_of`` value."""
    aggregated = spans.groupBy(*USER_PAIR_COLUMNS, "part_of").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("message_count").alias("message_count"),
        F.min("lowest_sender").alias("lowest_sender"),
        F.max("highest_sender").alias("highest_sender"),
    )
    return aggregated.drop("part_of")
