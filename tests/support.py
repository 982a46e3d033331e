"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlake.sources.data_folder import SCHEMAS

FOLDER_TABLES = [name for name in SCHEMAS if name not in ("bild", "freundschaften")]
Rows = Sequence[Mapping | Sequence]


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOW = at("2025-07-01")


def user(user_id: int, email: str | None = None, **values: object) -> dict:
    """Build a valid row for the user table."""
    return {
        "id": user_id,
        "email": email or f"u{user_id}@x.test",
        "created_at": NOW,
        "updated_at": NOW,
        **values,
    }


def sheet_row(seq: int, email: str | None, **cells: str | None) -> dict:
    return {"seq": seq, "workbook": "a.xlsx", "email": email, **cells}


def xml_record(
    seq: int, email: str, name: str = "", hobbies: Sequence[str] = ()
) -> tuple:
    hobbies_xml = "".join(f"<hobby>{hobby}</hobby>" for hobby in hobbies)
    return (
        seq,
        "a.xml",
        f"<user><email>{email}</email><name>{name}</name><hobbies>{hobbies_xml}</hobbies></user>",
    )


def document(seq: int, owner_email: str | None, **fields: object) -> tuple:
    return seq, "a.jsonl", json.dumps({"_id": owner_email, **fields})


def like(
    liked_email: str | None,
    status: str | None = "pending",
    time: str | None = "2024-03-01 07:00:00",
) -> dict:
    return {"liked_email": liked_email, "status": status, "timestamp": time}


def message(
    receiver_email: str | None,
    text: str | None,
    time: str | None = "2024-03-01 07:00:00",
    number: int | None = 1,
) -> dict:
    return {
        "receiver_email": receiver_email,
        "message": text,
        "timestamp": time,
        "conversation_id": number,
    }


def arrow_table(schema: str, data: Rows) -> pa.Table:
    """Build an Arrow table from rows given as mappings or sequences, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in data
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, data: Rows) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a DDL string or a table name in ``SCHEMAS``."""
    return spark.createDataFrame(arrow_table(schema, data))


def write_folder(folder: Path, **tables: Rows) -> str:
    """Write the given tables to a data folder as Parquet, with all other tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*FOLDER_TABLES, *tables}:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").toArrow()
    raw_rows = zip(*(column.to_pylist() for column in result.columns), strict=True)
    utc_rows = (
        tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row)
        for row in raw_rows
    )
    return sorted(
        utc_rows,
        key=lambda row: [
            (v is not None, str(v) if isinstance(v, list | dict) else v) for v in row
        ],
    )


def values(result: DataFrame, column: str) -> list:
    return [value for (value,) in rows(result, column)]


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL on the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in FOLDER_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a small tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    expected_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows(expected)
    ]
    assert rows(actual) == expected_rows


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` with the parameters of each selected test in the module that uses the calling fixture.

    Yields futures keyed by test ID. A small Spark job uses about one core, so running the jobs concurrently is much
    faster than running them sequentially.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            test.nodeid: pool.submit(run, **test.callspec.params)
            for test in tests
            if test.module is request.module
        }
    finally:
        pool.shutdown(cancel_futures=True)


class JobMetrics(NamedTuple):
    """Spark job count, total shuffle records written, and shuffle records read per task, grouped by stage."""

    jobs: int
    shuffled_rows: int
    rows_per_task: list[list[int]]


def collect_job_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> JobMetrics:
    """Run an action with a dedicated event log and parse its job and shuffle metrics from the log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in Path(log_dir, "work").read_bytes().splitlines()
        ]

    read, written = defaultdict(list), 0
    for task in (
        event
        for event in events
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event
    ):
        read[task["Stage ID"]].append(
            task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
        )
        written += task["Task Metrics"]["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
    return JobMetrics(
        sum(event["Event"] == "SparkListenerJobStart" for event in events),
        written,
        [*read.values()],
    )
