"""Round-trip tests for the CSV and database sinks. The edge-case strings are synthetic."""

from datetime import date

import pytest

from matchlake.model import MODEL
from matchlake.sinks.csv_dump import read_dump, write_dump
from matchlake.sinks.script import SCRIPT, write_script
from tests.support import at, rows, user

TEXTS = [
    None,
    "",
    " ",
    '""',
    '"',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#",
    "007",
    "a,\r\nb\r",
    "\n",
    "\x00",
    "\ufeff",
    "🙂" * 40_000,
]
TABLES = {
    "geschlecht": [(1, "🙂" * 100)],
    "nutzer": [
        user(1, geburtsdatum=date(1890, 3, 7), geschlecht_id=1, plz="01067", ort=" "),
        user(2**40),
    ],
    "messages": [
        (i, 1, None, text, at("2024-03-10 02:30:00.000001"), 2**40)
        for i, text in enumerate(TEXTS)
    ],
    "bild": [
        (1, bytes(range(256)) * 500, True, None, 1),
        (2, b"", False, None, 1),
        (3, None, False, "", 1),
    ],
    "freundschaften": [(1, 2**40, None, at("1969-12-31 23:59:59.5"), None)],
}


def test_csv_dump_round_trip_is_lossless(spark, make_data, tmp_path):
    data = make_data(**TABLES)
    write_dump(spark, data, str(tmp_path / "dump"))
    for name in MODEL:
        assert rows(read_dump(spark, str(tmp_path / "dump"), name)) == rows(data[name])


def test_script_drops_creates_and_loads_tables_in_foreign_key_order(
    spark, make_data, tmp_path
):
    data = make_data(
        nutzer=[user(7)],
        messages=[(1, 7, 7, ""), (2, 7, 7, 'a\n"b"\\')],
        bild=[(1, b"\x00\xff", True, None, 7)],
    )
    folder = tmp_path / "script"
    steps_df = write_script(
        data.sandbox("nutzer", "messages", "bild").current(), str(folder)
    )
    assert [name for _, name in rows(steps_df, "step_no", "table_name")] == [
        *reversed(MODEL),
        *MODEL,
        *MODEL,
    ]
    non_empty_tables = rows(
        steps_df.filter("row_count > 0"), "table_name", "row_count", "next_id"
    )
    assert non_empty_tables == [("bild", 1, 2), ("messages", 2, 3), ("nutzer", 1, 8)]
    assert rows(read_dump(spark, str(folder), "messages")) == rows(data["messages"])
    assert r"\x00FF" in "".join(file.read_text() for file in folder.glob("bild/*.csv"))

    sql = (folder / SCRIPT).read_text()
    assert "BEGIN;\nDROP TABLE IF EXISTS freundschaften;" in sql and sql.endswith(
        "COMMIT;\n"
    )
    assert all(
        f"FROM '{file.relative_to(folder)}'" in sql for file in folder.glob("*/*.csv")
    )
