"""Tests for erasure, retention, export and encryption. All users, messages and keys are synthetic."""

import json
import tracemalloc
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from matchlake.model import MODEL
from matchlake.plans import friendships
from matchlake.privacy import access, backup, queries, rectification, residue, scrubbing
from matchlake.sources.data_folder import DataFolder
from matchlake.sql_files import read_sql
from tests.odd_rows import request
from tests.support import (
    NOW,
    assert_tables_equal,
    at,
    document,
    rows,
    run_sql,
    user,
    values,
)

KEY = b"0123456789abcdef"
OTHER_KEY = b"fedcba9876543210"


def read_json_output(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in folder.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]


def test_subject_export_includes_all_subject_rows(spark, folders):
    for folder in (folders["small"], folders["odd"]):
        assert_tables_equal(
            queries.subject_export(spark, folder).drop("document"),
            run_sql(read_sql("subject_list_lengths"), folder),
        )


def test_export_document_includes_nulls_and_labels(make_data, tmp_path):
    data = make_data(
        nutzer=[user(1, geschlecht_id=1), user(2)],
        geschlecht=[(1, "weiblich")],
        interessiert_an=[(1, 1), (1, 9), (2, 1)],
        freundschaften=[(0, 1), (1, 2), (2, 3)],
        account_requests=[
            *[request(1, "export", "U1@x.test")] * 2,
            request(2, "export", "ghost@x.test"),
        ],
    )
    access.export_subject_data(data, data["account_requests"], str(tmp_path))
    [exported] = read_json_output(tmp_path / "documents")
    assert exported["user"]["geschlecht"] == "weiblich"
    assert exported["user"]["nachname"] is None
    assert exported["user"]["created_at"] == "2025-07-01T00:00:00.000000Z"
    assert [entry["label"] for entry in exported["interests"]] == ["weiblich", None]
    assert (
        len(exported["friendships"]),
        len(exported["requests"]),
        exported["likes_given"],
    ) == (2, 1, [])
    assert [
        entry["request_id"]
        for entry in read_json_output(tmp_path / "unmatched_requests")
    ] == [2]


def test_large_documents_round_trip_without_truncation(spark, make_data, tmp_path):
    data = make_data(
        nutzer=[user(1), user(2)],
        messages=[(message_id, 2, 1, "text\n" * 20) for message_id in range(20_000)],
        account_requests=[
            request(1, "export", "u1@x.test"),
            request(2, "export", "u2@x.test"),
        ],
    )
    access.export_subject_data(data, data["account_requests"], str(tmp_path))
    exported = rows(
        access.read_export(spark, str(tmp_path)),
        "nutzer_id",
        "messages_sent",
        "document",
    )
    assert [row[:2] for row in exported] == [(1, 20_000), (2, 0)]
    for _, sent_count, doc_json in exported:
        assert sorted(
            entry["id"] for entry in json.loads(doc_json)["messages_sent"]
        ) == list(range(sent_count))


def test_reports_unsearched_records_and_rejected_requests(spark, folders, store):
    data = DataFolder(spark, folders["odd"])
    unsearched_df = residue.scan_exports(data, data["account_requests"], store)[
        "unsearched"
    ]
    assert rows(unsearched_df) == [
        *(("activity_docs", seq) for seq in range(5, 10)),
        ("hobby_xml", 9),
        ("hobby_xml", 10),
    ]

    rectified = rectification.rectify_users(
        data["account_requests"], data.sandbox("nutzer", "geschlecht")
    )
    assert rows(rectified[rectification.REJECTED_REQUESTS], "request_id", "reason") == [
        (22, "too_long"),
        (24, "unknown_user"),
    ]
    unchanged_columns = ("id", "email", "created_at", "updated_at")
    assert rows(rectified["nutzer"], *unchanged_columns) == rows(
        data["nutzer"], *unchanged_columns
    )


def test_reporting_copy_suppresses_rare_attributes_and_has_stable_pseudonyms_per_key(
    spark, make_data
):
    data = make_data(
        nutzer=[
            user(n, geburtsdatum=date(1987 + n, 1, 1), plz=f"0106{n}")
            for n in (1, 2, 3)
        ],
        likes=[(1, 2, "pending", at("2024-03-01 23:59:59")), (77, 1)],
        messages=[
            (1, 1, 1, "to myself", at("2024-01-01")),
            (2, 3, None, "anonymous", NOW),
        ],
    )
    first, rerun, rekeyed = (
        rows(queries.publish_reporting_copy(spark, data.root, k, 2))
        for k in (KEY, KEY, OTHER_KEY)
    )
    assert [row[2:] for row in first] == [
        (1980, "01", None, False, 1, 1, 1, 1, date(2024, 3, 1)),
        (1980, "01", None, False, 0, 1, 0, 0, None),
        (None, None, None, True, 0, 0, 0, 1, None),
    ]
    assert first == rerun and len({row[1] for row in first + rekeyed}) == 6


def test_encrypted_backup_round_trips_and_rejects_wrong_key_or_missing_block(
    spark, folders, store
):
    data = DataFolder(spark, folders["odd"])
    tables = data.whole_model()
    backup_store = data.sandbox()
    empty_requests_df = data["account_requests"].limit(0)
    for name in ("nutzer", "messages", "bild"):
        tables[name] = tables[name].unionByName(
            spark.range(1000, 13_000), allowMissingColumns=True
        )
    saved = backup.back_up(tables, backup_store, KEY)
    block_count = saved["sealed_messages"].count()
    assert 1 < block_count < 100
    assert (
        dict(rows(backup.get_backup_row_counts(saved)))["messages"]
        == tables["messages"].count()
    )

    corrupted = backup_store.save(
        "lose a block", sealed_messages=saved["sealed_messages"].limit(block_count - 1)
    )
    for snapshot, key in ((saved, OTHER_KEY), (corrupted, KEY)):
        with pytest.raises(ValueError, match="backup is"):
            backup.restore(snapshot, key, empty_requests_df, store, NOW)
    restored = backup.restore(saved, KEY, empty_requests_df, store, NOW)
    assert {name: rows(restored[name]) for name in MODEL} == {
        name: rows(tables[name]) for name in MODEL
    }


def test_scrubbing_large_batch_uses_bounded_python_memory():
    raw, expected = (
        json.dumps({"friends": friends, "note": "x" * 100_000})
        for friends in (["a@x.test"], [])
    )
    batch = pa.RecordBatch.from_pylist(
        [{"doc_json": raw, "cuts": [{"role": "friend", "place": 0}]}] * 300
    )
    tracemalloc.start()
    try:
        match_count = sum(
            value.as_py() == expected
            for chunk in scrubbing._scrub_documents([batch])
            for value in chunk["doc_json"]
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert match_count == 300
    assert peak_bytes < batch.nbytes / 4
