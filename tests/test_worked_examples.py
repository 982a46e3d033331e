"""Boundary-case tests with manually calculated expected results. All users and messages are synthetic."""

from datetime import date

from matchlake.analytics import queries as analytics
from matchlake.plans.queries import profile_change_log
from matchlake.quality import queries as quality
from tests.odd_rows import T, later
from tests.support import document, rows, sheet_row, user, xml_record


def messages(*events):
    """Build message rows for a single conversation from (sender, receiver, timestamp) tuples."""
    return [
        (msg_id, receiver, sender, "text", ts, 1)
        for msg_id, (sender, receiver, ts) in enumerate(events)
    ]


def test_mutual_likes_first_liker_is_null_for_equal_or_null_timestamps(
    spark, make_data
):
    likes = [
        (1, 2, "a", later(seconds=1.9)),
        (2, 1, "b", T),
        (1, 3, "c", T),
        (3, 1, "d", T),
        (2, 3, "e", T),
        (3, 2),
    ]
    data = make_data(
        nutzer=[user(1), user(2), user(3)], likes=[*likes, (1, 1), (1, 9), (9, 1)]
    )
    assert rows(analytics.mutual_likes(spark, data.root)) == [
        (1, 2, "a", "b", later(seconds=1.9), 1, 2),
        (1, 3, "c", "d", T, 0, None),
        (2, 3, "e", None, None, None, None),
    ]


def test_funnel_counts_message_at_like_timestamp_but_requires_strictly_later_reply(
    spark, make_data
):
    data = make_data(
        likes=[(1, 2, None, T), (2, 1, None, None), (3, 4, None, T), (5, 6, None, T)],
        messages=messages(
            (1, 2, T),
            (2, 1, T),
            (3, 4, T),
            (4, 3, later(microseconds=1)),
            (5, 6, later(seconds=-1)),
        ),
    )
    assert rows(analytics.like_to_chat_funnel(spark, data.root)) == [
        (date(2024, 3, 1), 3, 1, 2, 1)
    ]


def test_conversation_summary_breaks_ties_by_id_and_excludes_null_timestamps(
    spark, make_data
):
    msgs = messages(
        (2, 1, T),
        (1, 2, T),
        (1, 2, later(seconds=10)),
        (2, 1, later(seconds=40)),
        (1, 2, None),
        (1, 1, T),
    )
    summary_df = analytics.conversation_summary(spark, make_data(messages=msgs).root)
    assert rows(summary_df) == [(1, 2, 1, 2, 2, 2, T, later(seconds=40), 2, 15.0)]


def test_burst_window_excludes_message_exactly_one_hour_old(spark, make_data):
    in_window_ts = later(hours=1, microseconds=-1)
    msgs = messages(
        (1, 7, T),
        (1, 8, later(hours=1)),
        (2, 7, T),
        (2, 8, in_window_ts),
        (2, 9, in_window_ts),
        (1, 7, T),
    )
    assert rows(
        analytics.message_burst_alerts(spark, make_data(messages=msgs).root, 2)
    ) == [(2, 3, in_window_ts, in_window_ts)]


def test_hobby_demand_counts_only_valid_ratings_from_existing_users(spark, make_data):
    data = make_data(
        nutzer=[user(user_id) for user_id in range(1, 5)],
        hobby=[(1, "Yoga"), (2, "unused")],
        nutzer_hobby=[(1, 1), (4, 1), (9, 1)],
        nutzer_hobby_praeferenz=[
            (1, 1, 100),
            (2, 1, 0),
            (3, 1, -40),
            (4, 1, 101),
            (9, 1, 50),
        ],
    )
    assert rows(analytics.hobby_supply_demand(spark, data.root)) == [
        (1, "Yoga", 2, 3, 1, 1, 1, 20.0),
        (2, "unused", 0, 0, 0, 0, 0, None),
    ]


def test_profile_change_log_ignores_reverted_changes(spark, make_data):
    sheet = [
        sheet_row(1, "U1@x.test", name="Neu, Kim"),
        sheet_row(2, "u1@x.test", name="Alt"),
        sheet_row(3, "new@x"),
    ]
    data = make_data(nutzer=[user(1, nachname="Alt")], profile_sheet=sheet)
    assert rows(profile_change_log(spark, data.root)) == [
        (1, "vorname", None, "Kim", 1)
    ]


def test_source_conflicts_compares_latest_values_case_sensitively(spark, make_data):
    data = make_data(
        profile_sheet=[
            sheet_row(1, "a@x", name="Alt, Kim", phone="0351 1"),
            sheet_row(2, "A@x", name="Neu"),
        ],
        hobby_xml=[xml_record(1, "a@x", "Neu, kim")],
        activity_docs=[document(1, " a@x", phone="(0351) 1")],
    )
    assert rows(quality.source_conflicts(spark, data.root)) == [
        ("a@x", "vorname", "Kim", "kim", None)
    ]


def test_near_miss_emails_matches_on_local_part_before_last_at_sign(spark, make_data):
    data = make_data(
        nutzer=[user(1, "Kim@b"), user(2, "@b")],
        profile_sheet=[sheet_row(1, "kim@a"), sheet_row(2, "kim@b")],
        hobby_xml=[
            xml_record(seq, email)
            for seq, email in enumerate(["kim@a", "KIM@c", "kim@c", "kim@c@d", "@c"])
        ],
    )
    assert rows(quality.near_miss_emails(spark, data.root)) == [
        ("kim@c", "kim@a", 2, 1)
    ]


def test_dependency_audit_excludes_rows_with_null_in_either_column(spark, make_data):
    locations = [("1", "A"), ("1", "A"), ("1", "a"), ("1", None), ("2", "B")]
    data = make_data(
        nutzer=[
            user(user_id, plz=postcode, ort=city)
            for user_id, (postcode, city) in enumerate(locations)
        ]
    )
    assert rows(
        quality.dependency_audit(spark, data.root).filter("rows_compared > 0")
    ) == [
        ("ort", "plz", 4, 3, 0, 0, True),
        ("plz", "ort", 4, 2, 1, 1, False),
    ]
