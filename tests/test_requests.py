"""Compare batch request processing with a sequential reference model. All users and keys are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from matchlake.model import MODEL, get_referencing_keys
from matchlake.plans.requests import (
    REJECTED_REQUESTS,
    process_backlog,
    process_requests,
)
from matchlake.privacy.backup import back_up, restore
from matchlake.privacy.traces import REQUEST_LOG
from matchlake.sources.data_folder import STORED_TABLE_ALIASES
from matchlake.sql_files import read_sql
from matchlake.streaming import loads
from tests.odd_rows import friend, later, request
from tests.support import NOW, arrow_table, rows, run_sql, user, values


class SequentialRequestModel:
    """Reference model that loads a data folder's tables into lists and applies requests one at a time."""

    def __init__(self, folder):
        def read_table(name):
            return pq.read_table(
                f"{folder}/{STORED_TABLE_ALIASES.get(name, name)}.parquet"
            ).to_pylist()

        self.tables = {name: read_table(name) for name in MODEL}
        self.corrected = {}
        requests = sorted(
            {row["request_id"]: row for row in read_table("account_requests")}.items()
        )
        self.log = [
            (req_id, min(self.accounts(row["email"]), default=None), *self.apply(row))
            for req_id, row in requests
        ]

    def accounts(self, email):
        email_key = (email or "").strip().lower()
        return {
            row["id"]
            for row in self.tables["nutzer"]
            if email_key and row["email"].strip().lower() == email_key
        }

    def apply(self, row):
        if row["kind"] not in ("friend", "picture", "rectify", "erase", "export"):
            return "unknown_kind", 0
        if not (user_ids := self.accounts(row["email"])):
            return "unknown_user", 0
        return getattr(self, row["kind"])(row, min(user_ids))

    def export(self, row, user_id):
        return "done", 0

    def friend(self, row, user_id):
        if (friend_id := min(self.accounts(row["friend_email"]), default=None)) is None:
            return "unknown_user", 0
        if user_id == friend_id or len(row["friend_status"] or "") > 100:
            return "quarantined", 0
        if any(
            {pair["nutzer_id_1"], pair["nutzer_id_2"]} == {user_id, friend_id}
            for pair in self.tables["freundschaften"]
        ):
            return "duplicate", 0
        new_row = (
            *sorted((user_id, friend_id)),
            row["friend_status"],
            row["requested_at"],
            row["responded_at"],
        )
        self.tables["freundschaften"].append(
            dict(zip(MODEL["freundschaften"].columns, new_row, strict=True))
        )
        return "done", 1

    def picture(self, row, user_id):
        has_profile_picture = any(
            pic["nutzer_id"] == user_id and pic["ist_profilbild"]
            for pic in self.tables["bild"]
        )
        if (
            row["picture_bytes"] is None
            and row["picture_link"] is None
            or row["is_profile"]
            and has_profile_picture
        ):
            return "quarantined", 0
        new_row = (
            None,
            row["picture_bytes"],
            bool(row["is_profile"]),
            row["picture_link"],
            user_id,
        )
        self.tables["bild"].append(
            dict(zip(MODEL["bild"].columns, new_row, strict=True))
        )
        return "done", 1

    def rectify(self, row, user_id):
        fields = {
            name: v.strip() if isinstance(v, str) else v
            for name, v in (row["correction"] or {}).items()
        }
        max_lengths = {"telefonnummer": 30, "plz": 10}
        if any(
            isinstance(value, str) and len(value) > max_lengths.get(name, 100)
            for name, value in fields.items()
        ):
            return "quarantined", 0
        gender_ids = {
            gender["geschlechtsidentitaet"]: gender["id"]
            for gender in self.tables["geschlecht"]
        }
        fields["geschlecht_id"] = gender_ids.get(fields.pop("geschlecht", None))
        order_key = (
            row["requested_at"].timestamp() if row["requested_at"] else -1e18,
            row["request_id"],
        )
        [user_row] = (
            account for account in self.tables["nutzer"] if account["id"] == user_id
        )
        for name, value in fields.items():
            if value not in (None, "") and order_key >= self.corrected.get(
                (user_id, name), order_key
            ):
                user_row[name], self.corrected[user_id, name] = value, order_key
        return "done", 1

    def erase(self, row, user_id):
        user_ids = self.accounts(row["email"])
        affected_count = 0
        for name, records in self.tables.items():
            id_columns = [
                key.column
                for table, key in get_referencing_keys(MODEL, "nutzer")
                if table.name == name
            ]
            id_columns += ["id"] * (name == "nutzer")
            matched_records = [
                record
                for record in records
                if any(record[column] in user_ids for column in id_columns)
            ]
            affected_count += len(matched_records)
            for record in matched_records:
                if name == "messages":
                    record.update(
                        {
                            column: None
                            for column in id_columns
                            if record[column] in user_ids
                        }
                    )
                else:
                    records.remove(record)
        return "done", affected_count


def generate_conflicting_requests(count, num_users):
    """Generate random requests for a small set of users so that conflicts are frequent."""
    rng = random.Random(1)

    def generate_email():
        email = f"u{rng.randrange(num_users + 2)}@x.test"
        return rng.choice([*[email] * 8, f" {email.upper()}", None])

    for request_id in range(count):
        yield request(
            request_id,
            rng.choice(
                [
                    *["friend", "picture", "rectify"] * 8,
                    "export",
                    "erase",
                    "Erase",
                    None,
                ]
            ),
            generate_email(),
            rng.choice([None, *(later(days=days) for days in range(5))]),
            friend_email=generate_email(),
            friend_status=rng.choice(["accepted", "pending", None, "x" * 101]),
            picture_bytes=rng.choice([None, b"", bytes([request_id % 256])]),
            is_profile=rng.choice([None, True, False]),
            correction={
                name: rng.choice([None, " ", f" {request_id} ", "x" * 11])
                for name in ("ort", "plz")
            },
        )


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reference_sql_matches_sequential_model(folders, folder):
    assert (
        rows(run_sql(read_sql("process_account_requests"), folders[folder]))
        == SequentialRequestModel(folders[folder]).log
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_batch_boundaries_do_not_affect_outcomes_or_tables(make_data, batches):
    pairs = [
        (left_id, right_id)
        for left_id in range(21)
        for right_id in range(21)
        if (left_id * 7 + right_id) % 5 == 0
    ]
    data = make_data(
        nutzer=[*map(user, range(20)), user(20, "U3@x.test ")],
        likes=pairs,
        nutzer_hobby=pairs * 2,
        messages=[(message_id, *pair, "text") for message_id, pair in enumerate(pairs)],
        stored_friendships=pairs[::2],
        stored_pictures=[(i, b"stored", i % 2 == 0, None, i) for i in range(8)],
        account_requests=[
            *generate_conflicting_requests(400, 20),
            *generate_conflicting_requests(30, 20),
        ],
    )
    actual = process_backlog(
        data["account_requests"], data.sandbox(*MODEL), NOW, batches
    )
    expected = SequentialRequestModel(data.root)
    assert len(Counter(outcome for _, _, outcome, _ in expected.log)) == 5
    assert rows(actual[REQUEST_LOG].drop("version")) == expected.log
    for name, table in MODEL.items():
        columns = [
            column for column in table.columns if (name, column) != ("bild", "id")
        ]
        assert rows(actual[name], *columns) == rows(
            arrow_table(name, expected.tables[name]).select(columns)
        ), name
