"""Test the data model's constraints and delete actions, and the pre-publish validation based on them."""

from collections import Counter

import pytest
from matchlake.operators.differences import diff_tables
from matchlake.operators.integrity import count_violations, violations
from matchlake.plans import accounts
from tests.support import NOW, rows, user, values, collect_job_metrics

VALID_TABLES = {
    "geschlecht": [(1, "w")],
    "hobby": [(1, "Yoga"), (2, "yoga")],
    "nutzer": [
        user(1, geschlecht_id=1, nachname="🙂" * 100),
        user(2),
        user(3, " "),
        user(4, "  "),
    ],
    "interessiert_an": [(2, 1)],
    "nutzer_hobby": [(1, 1), (1, 2)],
    "nutzer_hobby_praeferenz": [(1, 1, -100), (2, 2, 100)],
    "likes": [(1, 2), (2, 1)],
    "messages": [
        (1, 1, 1, "a", NOW, 1),
        (2, 1, 2, "a", NOW, None),
        (3, 1, 2, "a", NOW, None),
        (4, None, None),
    ],
    "bild": [(1, b"", True, None, 1), (2, None, False, "", 1), (3, None, False, "", 1)],
    "freundschaften": [(1, 2)],
}
INVALID_ROWS = {
    "geschlecht": [(2, "w"), (3, None)],
    "nutzer": [user(5, "U1@x.test "), user(6, plz="1" * 11), user(7, geschlecht_id=9)],
    "nutzer_hobby": [(1, 1), (6, 1)],
    "nutzer_hobby_praeferenz": [(2, 2, -101)],
    "likes": [(1, 1), (None, 2)],
    "messages": [(5, 1, 1, "b", NOW, 1), (6, 9, 5)],
    "bild": [(4, b"", True, None, 1), (5, None, False, None, 1)],
    "freundschaften": [(2, 1), (3, 3), (3, 9)],
}
EXPECTED_VIOLATIONS = [
    ("bild", "picture_content", "5"),
    ("bild", "profile_picture", "1"),
    ("bild", "profile_picture", "4"),
    ("freundschaften", "dangling:nutzer_id_2", "3:9"),
    ("freundschaften", "friend_order", "2:1"),
    ("freundschaften", "friend_order", "3:3"),
    ("freundschaften", "self_friendship", "3:3"),
    ("geschlecht", "label", "1"),
    ("geschlecht", "label", "2"),
    ("geschlecht", "required:geschlechtsidentitaet", "3"),
    ("likes", "required:liker_id", "2"),
    ("likes", "self_like", "1:1"),
    ("messages", "dangling:receiving_nutzer_id", "6"),
    ("messages", "message_key", "1"),
    ("messages", "message_key", "5"),
    ("nutzer", "dangling:geschlecht_id", "7"),
    ("nutzer", "email", "1"),
    ("nutzer", "email", "5"),
    ("nutzer", "too_long:plz", "6"),
    *[("nutzer_hobby", "primary_key", "1:1")] * 2,
    *[("nutzer_hobby_praeferenz", "primary_key", "2:2")] * 2,
    ("nutzer_hobby_praeferenz", "rating_range", "2:2"),
]


@pytest.fixture
def broken(make_data):
    return make_data(
        **{
            name: records + INVALID_ROWS.get(name, [])
            for name, records in VALID_TABLES.items()
        }
    )


def test_each_constraint_flags_exactly_its_violating_rows(spark, broken):
    assert rows(violations(broken)) == EXPECTED_VIOLATIONS
    assert count_violations(spark, broken) == Counter(
        f"{table}.{rule}" for table, rule, _ in EXPECTED_VIOLATIONS
    )


def test_merged_accounts_keep_one_profile_picture(make_data):
    users = [user(i, f"{'ab'[i > 2]}@x.test{' ' * i}") for i in range(1, 6)]
    data = make_data(nutzer=users, bild=[(i, b"", True, None, i) for i in (1, 2, 4, 5)])
    after = accounts.merge_duplicate_accounts(data.sandbox("nutzer", "bild"))
    assert rows(after["bild"].filter("ist_profilbild"), "id", "nutzer_id") == [
        (1, 1),
        (4, 3),
    ]
    assert after["bild"].count() == 4


@pytest.fixture
def many_messages(spark, make_data):
    """Return a valid store with 40,000 synthetic messages."""
    store = make_data(**VALID_TABLES).sandbox("geschlecht", "nutzer")
    user_exprs = ("1 AS sending_nutzer_id", "2 AS receiving_nutzer_id")
    message_exprs = (
        "'' AS content",
        "timestamp_seconds(hash(id)) AS zeitstempel",
        "xxhash64(id) AS conversation_id",
    )
    store.save(
        "fill",
        messages=spark.range(40_000).selectExpr("id", *user_exprs, *message_exprs),
    )
    return store


def test_diff_does_not_join_rows_from_files_shared_between_versions(
    spark, make_data, many_messages
):
    def append_messages(*messages):
        txn = many_messages.begin()
        txn.append("messages", make_data(messages=messages)["messages"])
        return txn.commit("add")

    before = append_messages((7, 1, 1), (None, 1, 1))
    after = append_messages((8, 1, 1), (50_000, 1, 1))
    diffs = []
    assert (
        collect_job_metrics(
            spark, lambda: diffs.extend(rows(diff_tables(before, after)))
        ).shuffled_rows
        < 41_000
    )
    assert diffs == rows(diff_tables(dict(before), dict(after)))
    assert {key for _, key, *_ in diffs} == {"", "7", "8", "50000"}
