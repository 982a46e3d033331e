"""Export the tables as a PostgreSQL bulk load script and data files, for databases that Spark cannot connect to."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from matchlake.concurrency import run_concurrently
from matchlake.model import MODEL, Table
from matchlake.operators.frames import literal_frame
from matchlake.plans.publishing import require_valid
from matchlake.sinks.csv_dump import CSV_FORMAT, MAX_ROWS_PER_FILE, read_dump
from matchlake.sinks.dialects import PostgreSQL
from matchlake.storage import files
from matchlake.storage.store import Snapshot

SCRIPT = "load.sql"

_STEP_SCHEMA = "table_name string, action string, step_no int, statement string, row_count bigint, next_id bigint"


def write_script(tables: Snapshot, folder: str) -> DataFrame:
    """Validate the tables and write their data files and load script to a new folder.

    Running ``psql -f load.sql`` in that folder replaces all ten tables in one transaction.
    Returns the script's steps. Load steps include the row count of the table's files and its next ID.
    """
    require_valid(tables)
    steps = [
        _build_step(name, "drop", [f"DROP TABLE IF EXISTS {name};"])
        for name in reversed(MODEL)
    ]
    steps += [
        _build_step(
            name, "create", [f"{ddl};" for ddl in PostgreSQL().statements(MODEL[name])]
        )
        for name in MODEL
    ]
    steps += run_concurrently(
        tables.spark,
        [
            partial(_write_table_load_step, tables, table, folder)
            for table in MODEL.values()
        ],
    )

    lines = [
        r"\set ON_ERROR_STOP on",
        "BEGIN;",
        *(step["statement"] for step in steps),
        "COMMIT;",
        "",
    ]
    files.create_text(tables.spark, f"{folder}/{SCRIPT}", "\n".join(lines))
    return literal_frame(
        tables.spark,
        [step | {"step_no": step_no} for step_no, step in enumerate(steps, 1)],
        _STEP_SCHEMA,
    )


def _write_table_load_step(tables: Snapshot, table: Table, folder: str) -> dict:
    """Write a table to CSV and return its load step, with the row count and next ID read back from the files.

    Binary columns are encoded in PostgreSQL's hex format.
    """
    name, path = table.name, f"{folder}/{table.name}"
    hex_columns = {
        f.name: concat(lit(r"\x"), F.hex(f.name))
        for f in table.fields
        if f.data_type == "binary"
    }
    tables[name].withColumns(hex_columns).write.options(
        **CSV_FORMAT, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path)
    next_id_expr = "zeroifnull(max(id)) + 1" if "id" in table.columns else "NULL"
    row_count, next_id = (
        read_dump(tables.spark, folder, name)
        .selectExpr("count(*)", next_id_expr)
        .first()
    )

    statements = [
        rf"\copy {name} ({', '.join(table.columns)}) FROM '{name}/{file}' WITH (FORMAT csv, HEADER, ENCODING 'UTF8')"
        for file in files.list_names(tables.spark, path)
        if file.endswith(".csv")
    ]
    if next_id is not None:
        identity_clause = f"GENERATED BY DEFAULT AS IDENTITY (MINVALUE {min(next_id, 1)} START WITH {next_id})"
        statements.append(f"ALTER TABLE {name} ALTER COLUMN id ADD {identity_clause};")
    return _build_step(name, "load", statements) | {
        "row_count": row_count,
        "next_id": next_id,
    }


def _build_step(table: str, action: str, statements: list[str]) -> dict:
    return {"table_name": table, "action": action, "statement": "\n".join(statements)}
