"""Test merge rules and the behaviour of repeated, incremental and aborted loads. All user data is synthetic."""

import pytest

from matchlake.errors import LoadAbortedError
from matchlake.operators.keys import with_email, with_label
from matchlake.plans import friendships, pictures
from matchlake.plans.profiles import ProfileOptions, load_profiles
from matchlake.plans.screening import SHEET_QUARANTINE, OnViolation
from matchlake.plans.summaries import user_overview
from tests.odd_rows import EDGE_CASE_TABLES, SHEET, request
from tests.support import NOW, at, rows, sheet_row, user, values

LATER = at("2026-01-01")


def test_negative_ratings_are_loaded_only_with_signed_option(make_data):
    data = make_data(profile_sheet=[sheet_row(1, "a@x", hobbies="h %-5%; h %7%")])
    for signed, rating in ((False, 7), (True, -5)):
        after = load_profiles(
            data.source("profile_sheet"),
            data.sandbox(),
            NOW,
            options=ProfileOptions(signed=signed),
        )
        assert values(after["nutzer_hobby_praeferenz"], "praeferenz") == [rating]


def test_incremental_and_repeated_loads_match_single_load(make_data):
    def load_batches(*batches):
        store = make_data().sandbox()
        for batch in batches:
            tables = load_profiles(
                make_data(profile_sheet=batch).source("profile_sheet"),
                store,
                NOW,
                OnViolation.QUARANTINE,
            )
        ratings = with_label(
            tables["nutzer_hobby_praeferenz"], tables["hobby"], "hobby_id", "name"
        )
        ratings_with_email = with_email(ratings, tables["nutzer"], "nutzer_id")
        return rows(user_overview(tables).drop("id")), rows(
            ratings_with_email, "email", "name", "praeferenz"
        )

    assert load_batches(SHEET[:3], SHEET[3:], SHEET) == load_batches(SHEET)


def test_invalid_row_aborts_strict_load_even_if_merge_would_discard_it(make_data):
    invalid_row = sheet_row(2, " A@x", hobbies="h %101%", name="x" * 101)
    data = make_data(
        profile_sheet=[sheet_row(1, "a@x", hobbies="h %10%"), invalid_row],
        nutzer=[user(1)],
    )
    store = data.sandbox("nutzer")
    with pytest.raises(
        LoadAbortedError, match=r"1 invalid records: bad_weight \(1\), too_long \(1\)"
    ):
        load_profiles(data.source("profile_sheet"), store, NOW)
    assert values(store.current()["nutzer"], "id") == [1]

    after = load_profiles(
        data.source("profile_sheet"), store, NOW, OnViolation.QUARANTINE
    )
    assert rows(after[SHEET_QUARANTINE], *invalid_row, "rules") == [
        (*invalid_row.values(), ["too_long", "bad_weight"])
    ]


def test_friendship_loads_are_idempotent_and_record_rejection_reasons(make_data):
    data = make_data(**EDGE_CASE_TABLES)
    store = data.sandbox("nutzer")
    first, second = (
        friendships.load_friendships(data["account_requests"], store) for _ in range(2)
    )
    assert rows(second["freundschaften"]) == rows(first["freundschaften"])
    assert rows(
        first[friendships.REJECTED_REQUESTS], "request_id", "outcome", "reason"
    ) == [
        (1, "quarantined", "self_friendship"),
        (2, "quarantined", "too_long"),
        (8, "skipped", "unknown_user"),
        (9, "skipped", "unknown_user"),
    ]

    imported = friendships.import_friend_lists(
        data.source("activity_docs"), store, LATER
    )
    assert set(rows(imported["freundschaften"])) - set(
        rows(first["freundschaften"])
    ) == {(1, 8, None, LATER, None)}
    assert values(imported[friendships.REJECTED_ENTRIES], "reason") == [
        "self_friendship",
        "unknown_friend",
        "unknown_friend",
    ]


def test_picture_load_keeps_existing_profile_picture_and_deduplicates_requests(
    make_data,
):
    initial_request = request(
        5, "picture", "u1@x.test", picture_bytes=b"\x00", is_profile=True
    )
    late_requests = [
        request(i, "picture", "u1@x.test", picture_link="l", is_profile=i == 1)
        for i in (1, 2)
    ]
    store = make_data(nutzer=[user(1)]).sandbox("nutzer")
    for requests in ([initial_request], [initial_request, *late_requests]):
        after = pictures.load_pictures(
            make_data(account_requests=requests)["account_requests"], store
        )
    assert rows(after["bild"]) == [
        (1, b"\x00", True, None, 1),
        (2, None, False, "l", 1),
    ]
    assert rows(after[pictures.REJECTED_REQUESTS], "request_id", "reason") == [
        (1, "profile_picture")
    ]
