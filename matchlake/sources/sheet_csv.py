"""Read the profile sheet from a folder of CSV exports whose columns may be reordered, renamed or missing."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_count,
    regexp_replace,
    size,
    when,
)

from matchlake.functions.rules import matching_condition_names
from matchlake.functions.text import blank_to_null
from matchlake.operators.joins import broadcast_if_small, lookup_join
from matchlake.sources.file_scan import (
    Export,
    build_file_glob,
    scan_position,
    scanned_file_name,
    list_skipped_files,
)
from matchlake.sources.sheet import (
    SHEET_COLUMNS,
    HEADERS,
    MISSING_COLUMNS_PREFIX,
    REQUIRED_COLUMNS,
)
from matchlake.storage.scratch import materialize


def read_sheet_exports(
    spark: SparkSession, folder: str, separator: str = ","
) -> Export:
    """Read each data row as (workbook, sheet_row, eight sheet columns). Blank cells become null.

    All files are read by position in a single scan, regardless of layout. Each file's header is then used to
    map positions to columns. Files missing a required column are rejected.
    """
    raw_columns = [
        f"c{index}" for index in range(_max_header_width(spark, folder, separator))
    ]
    reader = spark.read.schema(", ".join(f"{column} string" for column in raw_columns))
    raw_df = reader.csv(
        folder,
        sep=separator,
        escape='"',
        multiLine=True,
        pathGlobFilter=build_file_glob("csv"),
    )
    # Files are never split in multiLine mode, so each file's records get consecutive IDs.
    row_id = monotonically_increasing_id().alias("place")
    records_df = materialize(
        raw_df.select(scanned_file_name(), row_id, array(*raw_columns).alias("texts"))
    )

    headers_df = records_df.groupBy("file_name").agg(
        F.min("place").alias("header_place"), min_by("texts", "place").alias("header")
    )
    missing_columns = matching_condition_names(
        {column: isnull(column) for column in REQUIRED_COLUMNS}
    )
    reason = when(
        size(missing_columns) > 0,
        concat(lit(MISSING_COLUMNS_PREFIX), array_join(missing_columns, ", ")),
    )
    column_indexes_df = headers_df.withColumns(
        {column: _header_index(column) for column in SHEET_COLUMNS}
    )
    layouts_df = materialize(
        column_indexes_df.withColumn("reason", reason).drop("header")
    )

    joined_df = lookup_join(
        records_df,
        broadcast_if_small(layouts_df.filter("reason IS NULL")),
        "file_name",
        "inner",
    )
    data_rows_df = joined_df.filter("place > header_place").select(
        col("file_name").alias("workbook"),
        expr("place - header_place + 1").alias("sheet_row"),
        *(
            blank_to_null(get("texts", column)).alias(column)
            for column in SHEET_COLUMNS
        ),
    )
    rejected_df = layouts_df.filter("reason IS NOT NULL").select("file_name", "reason")
    return Export(
        data_rows_df, rejected_df.union(list_skipped_files(spark, folder, "csv"))
    )


def _max_header_width(spark: SparkSession, folder: str, separator: str) -> int:
    """Return an upper bound on the column count of any header. A header ends at the first line with no open quote."""
    lines_df = spark.read.text(folder, pathGlobFilter=build_file_glob("csv")).filter(
        "trim(value) <> ''"
    )
    # A quote in the middle of a field does not start a quoted value.
    literal_quote_pattern = rf'(?<=[^"\Q{separator}\E])"(?=[^"\Q{separator}\E])'
    counts_df = lines_df.select(
        *scan_position(),
        regexp_count(
            regexp_replace("value", literal_quote_pattern, ""), lit('"')
        ).alias("quotes"),
        regexp_count("value", lit(rf"\Q{separator}\E")).alias("separators"),
    )
    file_window = Window.partitionBy("file_name").orderBy("line")
    cumulative_df = counts_df.filter("split = 0").withColumns(
        {c: F.sum(c).over(file_window) for c in ("quotes", "separators")}
    )
    headers_df = (
        cumulative_df.filter("quotes % 2 = 0")
        .groupBy("file_name")
        .agg(F.min("separators").alias("separators"))
    )
    first_lines_df = cumulative_df.groupBy("file_name").agg(F.min("separators"))
    return (
        headers_df.union(first_lines_df).agg(F.max("separators")).first()[0] or 0
    ) + 1


def _header_index(column: str) -> Column:
    """Return the column's zero-based index in the header, or null if it is missing."""
    return (
        coalesce(
            *(nullifzero(array_position("header", name)) for name in HEADERS[column])
        ).cast("int")
        - 1
    )
