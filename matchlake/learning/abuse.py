"""Anomaly detection for accounts whose like and message activity suggests spam or harassment.

The score is unsupervised: it measures how far an account's signals exceed the mean of active accounts. It prioritizes
accounts for moderator review and is not a verdict. Once verdicts exist, ``moderation`` uses them as labels to learn
weights for the same signals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    size,
    sqrt,
    stddev_pop,
    struct,
    xxhash64,
)

from matchlake.analytics.conversations import detect_message_bursts
from matchlake.analytics.engagement import aggregate_contacts
from matchlake.functions.rules import matching_condition_names
from matchlake.functions.text import normalize_text
from matchlake.model import Tables
from matchlake.operators.joins import with_totals
from matchlake.storage.scratch import materialize

# Each signal counts the account's contacts that match its SQL predicate.
CONTACT_SIGNALS = {
    "unanswered": "messages_sent > 0 AND messages_received = 0",
    "unsolicited": "messages_sent > 0 AND messages_received = 0 AND likes_given + likes_received = 0",
    "declined_by": "declined",
    "written_despite_decline": "declined AND messages_sent > 0",
}
# The last two are the maximum number of recipients within one hour and of a single message text.
SIGNALS = (*CONTACT_SIGNALS, "peak_receivers", "same_text_receivers")
# A signal is listed as a reason when the z-score of its log1p value reaches this threshold.
OUTLIER_THRESHOLD = 3.0
# Standard deviation floor. Without it, a signal that is almost always 0 would make a single incident look extreme.
MIN_DEVIATION = 0.5
MIN_REASONS_TO_FLAG = 2


def score_accounts(tables: Tables) -> DataFrame:
    """Return one row per user with the signals, a non-negative ``score``, its ``reasons`` and ``flagged``."""
    accounts = materialize(compute_account_signals(tables))
    log_signals = {name: log1p(name) for name in SIGNALS}
    stat_exprs = [
        struct(avg(signal), stddev_pop(signal)).alias(name)
        for name, signal in log_signals.items()
    ]
    baseline_stats = accounts.filter("actions > 0").agg(*stat_exprs).first().asDict()
    z_scores = {
        name: greatest(
            (log_signals[name] - (mean or 0)) / max(stddev or 0, MIN_DEVIATION), lit(0)
        )
        for name, (mean, stddev) in baseline_stats.items()
    }
    reasons = matching_condition_names(
        {name: value >= OUTLIER_THRESHOLD for name, value in z_scores.items()}
    )
    return accounts.select(
        col("id").alias("nutzer_id"),
        *SIGNALS,
        sqrt(sum(value**2 for value in z_scores.values())).alias("score"),
        array_join(reasons, ", ").alias("reasons"),
        (size(reasons) >= MIN_REASONS_TO_FLAG).alias("flagged"),
    )


def compute_account_signals(tables: Tables) -> DataFrame:
    """Return each user's ``id``, ``SIGNALS`` and ``actions`` (the number of likes and messages sent to others)."""
    messages = tables["messages"]
    contact_signals = (
        aggregate_contacts(tables["likes"], messages)
        .filter("other <> id")
        .groupBy("id")
        .agg(
            expr("sum(likes_given + messages_sent) AS actions"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in CONTACT_SIGNALS.items()
            ),
        )
    )
    by_sender_and_text = messages.filter(normalize_text("content").isNotNull()).groupBy(
        "sending_nutzer_id", xxhash64(normalize_text("content"))
    )
    receiver_counts = by_sender_and_text.agg(
        count_distinct("receiving_nutzer_id").alias("receivers")
    )
    receiver_signals = {
        "peak_receivers": detect_message_bursts(messages, min_receivers=1).select(
            "sender_id", "peak_receivers"
        ),
        "same_text_receivers": receiver_counts.groupBy("sending_nutzer_id").agg(
            F.max("receivers")
        ),
    }
    return with_totals(
        tables["nutzer"].select("id").join(contact_signals, "id", "left").fillna(0),
        receiver_signals,
    )
