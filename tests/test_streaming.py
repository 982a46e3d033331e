"""Tests for streaming jobs with restarts, replays and late data. All users and messages are synthetic."""

from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchlake.plans.screening import SHEET_QUARANTINE
from matchlake.storage.store import Store
from matchlake.streaming import loads, matches, messages
from matchlake.streaming.batches import read_parquet_stream
from matchlake.streaming.upserts import UpsertTable
from tests.odd_rows import T, later, request
from tests.support import (
    arrow_table,
    document,
    make_df,
    message,
    rows,
    sheet_row,
    user,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes input rows and runs a job from its checkpoint until all input is processed."""
    input_dir, file_ids = tmp_path / "inbox", count()
    input_dir.mkdir()

    def run_job(job, target_store, table, records):
        if records:
            pq.write_table(
                arrow_table(table, records), input_dir / f"{next(file_ids)}.parquet"
            )
        job(
            read_parquet_stream(spark, str(input_dir), table), target_store
        ).awaitTermination()
        return target_store.current()

    return run_job


class FailAfterCommitStore(Store):
    """Store that simulates a failure after the commit but before Spark checkpoints the batch as complete."""

    def record(self, snapshot, job):
        super().record(snapshot, job)
        raise OSError("power cut")


@contextmanager
def unreadable(rows_of_dataset, condition):
    """Temporarily corrupt the files containing rows that match `condition`, so any job that reads them fails."""
    uris = values(
        rows_of_dataset.filter(condition).select("_metadata.file_path").distinct(),
        "file_path",
    )
    original_contents = {
        file: file.read_bytes()
        for file in (Path(unquote(urlparse(uri).path)) for uri in uris)
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_late_sheet_row_fills_nulls_without_overwriting_values(deliver, store):
    deliver(
        loads.upsert_profiles,
        store,
        "profile_sheet",
        [sheet_row(5, "a@x", name="Neu"), sheet_row(6, "b@x")],
    )
    tables = deliver(
        loads.upsert_profiles,
        store,
        "profile_sheet",
        [sheet_row(1, "A@x", name="Alt, Kim"), sheet_row(2, " ")],
    )
    profiles = rows(
        loads.get_current_profiles(tables),
        "email",
        "nachname",
        "vorname",
        "rows_merged",
        "last_seq",
    )
    assert profiles == [("a@x", "Neu", "Kim", 2, 5), ("b@x", None, None, 1, 6)]
    assert values(tables[SHEET_QUARANTINE], "seq") == [2]


def test_replayed_batch_does_not_duplicate_messages_without_key(
    spark, deliver, make_data
):
    store = make_data(nutzer=[user(1)]).sandbox("nutzer")
    email = "u1@x.test"
    first_batch = [
        document(
            1,
            email,
            messages=[message(email, "undated", time=None), message(email, "first")],
        )
    ]
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            loads.load_activity,
            FailAfterCommitStore(spark, store.root),
            "activity_docs",
            first_batch,
        )
    second_batch = [
        document(
            2,
            email,
            messages=[
                message(email, "same key"),
                message(email, "other key", number=2),
            ],
        )
    ]
    tables = deliver(loads.load_activity, store, "activity_docs", second_batch)
    assert rows(tables["messages"], "id", "content") == [
        (1, "undated"),
        (2, "first"),
        (3, "other key"),
    ]


def test_batch_without_erasures_does_not_rewrite_tables(deliver, make_data):
    store = make_data(nutzer=[user(1), user(2)], messages=[(1, 1, 2)]).sandbox(
        "nutzer", "messages"
    )
    after_erasure = deliver(
        loads.erase_users,
        store,
        "account_requests",
        [request(1, "erase", "u1@x.test", None)],
    )
    assert values(after_erasure["nutzer"], "id") == [2]
    assert rows(
        after_erasure["messages"], "receiving_nutzer_id", "sending_nutzer_id"
    ) == [(None, 2)]

    noop_requests = [
        request(2, "erase", "u1@x.test"),
        request(3, "export", "u2@x.test"),
    ]
    assert (
        deliver(loads.erase_users, store, "account_requests", noop_requests).datasets
        == after_erasure.datasets
    )


def test_daily_counts_deduplicate_late_messages(deliver, store):
    deliver(
        messages.count_daily,
        store,
        "messages",
        [(1, 2, 1, "a", T, 1), (2, None, 1, "a", T, 1)],
    )
    deliver(
        messages.count_daily,
        store,
        "messages",
        [(3, 2, 1, "a", later(days=400), 1), (4, 2, 1, "undated")],
    )
    tables = deliver(
        messages.count_daily,
        store,
        "messages",
        [(5, 2, 1, "b", T, 1), (6, None, 1, "a", T, 1)],
    )
    assert rows(tables[messages.DAILY_MESSAGES]) == [
        (date(2024, 3, 1), 4, 3, 2, 1),
        (date(2025, 4, 5), 1, 1, 0, 1),
    ]


def test_late_message_merges_two_sessions(deliver, store):
    first_batch = [
        (1, 2, 1, "a", T),
        (2, 2, 1, "b", later(hours=1)),
        (3, 2, 1, "c", later(minutes=90, microseconds=1)),
    ]
    assert (
        messages.get_current_sessions(
            deliver(messages.track_sessions, store, "messages", first_batch)
        ).count()
        == 3
    )
    tables = deliver(
        messages.track_sessions,
        store,
        "messages",
        [(4, 1, 2, "between", later(minutes=30))],
    )
    assert rows(messages.get_current_sessions(tables)) == [
        (1, 2, T, later(hours=1), 3, True),
        (1, 2, first_batch[2][-1], first_batch[2][-1], 1, False),
    ]


def test_profile_batch_prunes_buckets_by_email(deliver, store):
    tables = deliver(
        loads.upsert_profiles,
        store,
        "profile_sheet",
        [sheet_row(1, "a@x"), sheet_row(2, "b@x")],
    )
    with unreadable(tables[loads.PROFILES.name], "email = 'b@x'"):
        tables = deliver(
            loads.upsert_profiles, store, "profile_sheet", [sheet_row(3, "a@x")]
        )
    assert rows(loads.get_current_profiles(tables), "email", "rows_merged") == [
        ("a@x", 2),
        ("b@x", 1),
    ]


def test_activity_batch_prunes_partitions_by_key(deliver, make_data):
    data = make_data(
        nutzer=[user(1), user(2)],
        likes=[(2, 1)],
        messages=[(7, 1, 2, "old", later(days=-400), 1)],
    )
    store = data.sandbox("nutzer", "likes", "messages")
    recipient = "u2@x.test"
    first_batch = [document(1, "u1@x.test", messages=[message(recipient, "a")])]
    tables = deliver(loads.load_activity, store, "activity_docs", first_batch)
    second_batch = [
        document(
            2,
            "u1@x.test",
            messages=[
                message(recipient, "same key"),
                message(recipient, "b", number=2),
            ],
        )
    ]
    with unreadable(tables["messages"], "id = 7"), unreadable(
        tables["likes"], "liker_id = 2"
    ):
        tables = deliver(loads.load_activity, store, "activity_docs", second_batch)
    assert rows(tables["messages"], "id", "content") == [(7, "old"), (8, "a"), (9, "b")]
    assert rows(tables["likes"], "liker_id", "liked_nutzer_id") == [(2, 1)]


def test_late_row_does_not_scan_intermediate_date_partitions(deliver, store):
    sparse_messages = [(i, 2, 1, "a", later(days=200 * i), 1) for i in range(3)]
    tables = deliver(messages.count_daily, store, "messages", sparse_messages)
    middle_day_filter = "message_day = '2024-09-17'"
    with unreadable(tables["seen_messages"], middle_day_filter), unreadable(
        tables["seen_senders"], middle_day_filter
    ):
        tables = deliver(messages.count_daily, store, "messages", sparse_messages[::2])
    assert rows(tables[messages.DAILY_MESSAGES], "rows_seen", "message_count") == [
        (1, 1),
        (2, 1),
        (2, 1),
    ]


def test_session_lookback_is_bounded_by_longest_session(deliver, store):
    session_job = partial(messages.track_sessions, gap=timedelta(days=20))
    session_messages = [(i, 2, 1, "a", later(days=20 * i)) for i in range(8)]
    tables = deliver(
        session_job,
        store,
        "messages",
        [*session_messages[:6], (9, 2, 1, "a", later(days=-400))],
    )
    with unreadable(tables[messages.SESSIONS.name], "message_count = 1"):
        deliver(session_job, store, "messages", session_messages[6:7])
        tables = deliver(session_job, store, "messages", session_messages[7:])
    assert rows(
        messages.get_current_sessions(tables), "started_at", "message_count"
    ) == [(later(days=-400), 1), (T, 8)]


def test_match_is_emitted_once_despite_replayed_and_out_of_order_likes(
    spark, deliver, store
):
    reciprocal_like = (2, 1, None, later(days=7))
    out_of_window_like = (4, 3, None, later(days=7, microseconds=1))
    first_batch = [reciprocal_like, (3, 4, None, T), (9, 8, None, later(days=700))]
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(
            matches.announce_matches,
            FailAfterCommitStore(spark, store.root),
            "likes",
            first_batch,
        )
    deliver(
        matches.announce_matches, store, "likes", [(1, 2, None, T), out_of_window_like]
    )
    tables = deliver(matches.announce_matches, store, "likes", [reciprocal_like])
    assert rows(tables[matches.MATCHES]) == [(1, 2, T, later(days=7))]


def test_batch_compaction_keeps_latest_rows(spark, store):
    table = UpsertTable("counters", ("key",), max_batches=2)
    for batch_id in range(4):
        txn = store.begin()
        updates_df = make_df(
            spark, "key int, value int", [(-1, batch_id), (batch_id, batch_id)]
        )
        table.stage(
            txn,
            updates_df,
            removed_keys=make_df(
                spark, "key int", [(batch_id - 2,)] if batch_id > 1 else []
            ),
        )
        tables = txn.commit("count")
    assert len(tables.datasets["counters"].folders) == 2
    assert rows(table.read(tables)) == [(-1, 3), (2, 2), (3, 3)]
