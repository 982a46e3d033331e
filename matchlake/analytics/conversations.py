"""Conversation summaries, reply delays and message burst detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnull,
    lead,
    least,
    min_by,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from matchlake.functions.times import (
    MICROS_PER_SECOND,
    duration_to_micros,
    micros_between,
    time_bucket,
    utc_month,
)
from matchlake.operators.joins import lookup_join
from matchlake.operators.keys import USER_PAIR_COLUMNS, unordered_pair
from matchlake.operators.windows import with_previous, with_running_total
from matchlake.storage.scratch import materialize

# Conversation ids are reused across user pairs, so the key must include the pair.
CONVERSATION_KEY = (*USER_PAIR_COLUMNS, "conversation_id")
MESSAGE_ORDER = ("zeitstempel", "id")
REPLY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
BURST_WINDOW = timedelta(hours=1)


def get_message_events(messages: DataFrame) -> DataFrame:
    """Return timestamped messages between distinct users, with ``sender``, ``receiver`` and pair key but no text."""
    return messages.filter(
        "sending_nutzer_id <> receiving_nutzer_id AND zeitstempel IS NOT NULL"
    ).select(
        *unordered_pair("sending_nutzer_id", "receiving_nutzer_id"),
        col("sending_nutzer_id").alias("sender"),
        col("receiving_nutzer_id").alias("receiver"),
        "conversation_id",
        *MESSAGE_ORDER,
    )


def with_reply_delays(messages: DataFrame) -> DataFrame:
    """Return message events with ``delay``: seconds since the previous message, if the other user sent it."""
    events = with_previous(
        get_message_events(messages).drop("receiver"),
        CONVERSATION_KEY,
        MESSAGE_ORDER,
        ["sender", "zeitstempel"],
    )
    delay_seconds = (
        micros_between("previous.zeitstempel", "zeitstempel") / MICROS_PER_SECOND
    )
    return events.withColumn(
        "delay", when(col("previous.sender") != col("sender"), delay_seconds)
    )


def summarize_conversations(messages: DataFrame) -> DataFrame:
    """Return each conversation's message counts, initiator, time range, reply count and mean reply delay."""
    return (
        with_reply_delays(messages)
        .groupBy(*CONVERSATION_KEY)
        .agg(
            count_if(col("sender") == col(USER_PAIR_COLUMNS[0])).alias("sent_by_1"),
            count_if(col("sender") == col(USER_PAIR_COLUMNS[1])).alias("sent_by_2"),
            F.max(when(isnull("previous"), col("sender"))).alias("opened_by"),
            F.min("zeitstempel").alias("first_at"),
            F.max("zeitstempel").alias("last_at"),
            count("delay").alias("replies"),
            avg("delay").alias("mean_reply_seconds"),
        )
    )


def compute_reply_quantiles(messages: DataFrame) -> DataFrame:
    """Return the reply count and approximate reply delay quantiles per month."""
    approx_quantiles = percentile_approx(
        "delay", list(REPLY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    monthly_stats = (
        with_reply_delays(messages)
        .filter("delay IS NOT NULL")
        .groupBy(utc_month("zeitstempel").alias("reply_month"))
        .agg(count("*").alias("replies"), approx_quantiles.alias("quantiles"))
    )
    quantile_cols = [
        get("quantiles", index).alias(name)
        for index, name in enumerate(REPLY_QUANTILES)
    ]
    return monthly_stats.select("reply_month", "replies", *quantile_cols)


def detect_message_bursts(
    messages: DataFrame, min_receivers: int, window: timedelta = BURST_WINDOW
) -> DataFrame:
    """Return senders with at least ``min_receivers`` distinct receivers in a sliding window, and their peak count.

    Recounting distinct receivers for each message would be quadratic. Instead, emit +1 when a receiver enters the
    window and -1 when they leave it. The running total of these deltas is the exact count at any point in time.
    """
    intervals = materialize(
        _build_receiver_intervals(get_message_events(messages), window)
    )
    candidate_senders = (
        intervals.groupBy("sender").count().filter(col("count") >= min_receivers)
    )
    candidate_intervals = lookup_join(
        intervals, candidate_senders, "sender", "left_semi"
    )
    deltas = candidate_intervals.selectExpr(
        "sender", "stack(2, enters, 1, leaves, -1) AS (at, step)"
    )
    net_deltas = materialize(
        deltas.groupBy("sender", "at").agg(F.sum("step").alias("step"))
    )
    receiver_counts = with_running_total(
        net_deltas, ["sender"], ["at"], col("step"), "reach"
    )
    return (
        receiver_counts.filter(col("reach") >= min_receivers)
        .groupBy(col("sender").alias("sender_id"))
        .agg(
            F.max("reach").alias("peak_receivers"),
            timestamp_micros(min_by("at", struct(-col("reach"), "at"))).alias(
                "peak_at"
            ),
            timestamp_micros(F.min("at")).alias("first_alert_at"),
        )
    )


def _build_receiver_intervals(events: DataFrame, window: timedelta) -> DataFrame:
    """Return the (sender, enters, leaves) intervals during which a receiver is in the sender's sliding window.

    Intervals for the same sender and receiver never overlap. Messages in one window-sized time bucket form a
    contiguous interval, so each pair has at most one row per bucket regardless of message volume.
    """
    event_micros = unix_micros("zeitstempel")
    buckets = events.groupBy(
        "sender", "receiver", time_bucket("zeitstempel", window)
    ).agg(
        F.min(event_micros).alias("enters"),
        (F.max(event_micros) + duration_to_micros(window)).alias("expires"),
    )
    next_start = lead("enters").over(
        Window.partitionBy("sender", "receiver").orderBy("enters")
    )
    return buckets.select(
        "sender", "enters", least("expires", next_start).alias("leaves")
    )
