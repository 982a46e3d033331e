"""CSV table dumps that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``, as PostgreSQL's COPY expects. Timestamps include
microseconds and a zone offset, and binary values are Base64-encoded.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, unbase64

from matchlake.concurrency import run_concurrently
from matchlake.model import MODEL, Table, Tables, get_table_definitions

CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Limit file size because multiline CSV is not splittable: each file is read by a single task.
MAX_ROWS_PER_FILE = 500_000


def write_dump(spark: SparkSession, tables: Tables, folder: str) -> None:
    """Write each model table to ``<folder>/<table>``, which must not exist yet."""

    def write_table(table: Table) -> None:
        df = tables[table.name].select(*table.columns)
        encoded = df.withColumns(
            {column: base64(column) for column in _binary_columns(table)}
        )
        encoded.write.options(**CSV_FORMAT, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(
            f"{folder}/{table.name}"
        )

    run_concurrently(
        spark, [partial(write_table, table) for table in get_table_definitions(tables)]
    )


def read_dump(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one table from a dump using its declared schema."""
    table = MODEL[table_name]
    binary_columns = _binary_columns(table)
    schema = ", ".join(
        f"{f.name} {'string' if f.name in binary_columns else f.data_type}"
        for f in table.fields
    )
    # Spark reads "" as null by default. With a null sentinel that matches no value, only empty fields become null.
    reader = spark.read.schema(schema).options(**CSV_FORMAT, nullValue=uuid.uuid4().hex)
    df = reader.csv(f"{folder}/{table_name}", multiLine=True, mode="FAILFAST")
    return df.withColumns({column: unbase64(column) for column in binary_columns})


def _binary_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.data_type == "binary"]
