"""A common interface for reading the three exports from their original files or from Parquet.

DataFrames are unordered, but the merges depend on record order, so every reader returns a ``seq``
column. For original files, it increases by file name and then by position within the file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchlake.operators.frames import rebalance_file_scan
from matchlake.operators.ids import number_rows
from matchlake.operators.joins import broadcast_if_small, lookup_join
from matchlake.sources.activity import ACTIVITY_SCHEMA, read_json_lines
from matchlake.sources.file_scan import Export, list_skipped_files
from matchlake.sources.hobby_xml import HOBBY_XML_SCHEMA
from matchlake.sources.sheet import SHEET_SCHEMA
from matchlake.sources.sheet_csv import read_sheet_exports
from matchlake.sources.workbooks import read_workbooks
from matchlake.sources.xml_files import read_xml_files


@dataclass(frozen=True)
class Source:
    """The path and file format of an export."""

    path: str
    format: str = "parquet"

    @classmethod
    def parse(cls, spec: str) -> Source:
        """Parse a source specified as ``<path>`` or ``<format>=<path>``."""
        file_format, separator, path = spec.partition("=")
        return (
            cls(path, file_format) if separator and file_format.isalpha() else cls(spec)
        )


def read_profiles(spark: SparkSession, source: Source) -> Export:
    """Read the profile sheet from ``parquet``, ``xlsx`` or ``csv``."""
    match source.format:
        case "parquet":
            return _read_parquet_export(spark, source, SHEET_SCHEMA)
        case "xlsx":
            return _assign_seq(
                read_workbooks(spark, source.path), "workbook", "sheet_row"
            )
        case "csv":
            return _assign_seq(
                read_sheet_exports(spark, source.path), "workbook", "sheet_row"
            )
    raise ValueError(f"profiles cannot be read from {source.format!r}")


def read_hobbies(spark: SparkSession, source: Source) -> Export:
    """Read the hobby records from ``parquet`` or ``xml``."""
    match source.format:
        case "parquet":
            return _read_parquet_export(spark, source, HOBBY_XML_SCHEMA)
        case "xml":
            return _assign_seq(
                read_xml_files(spark, source.path), "file_name", "record_no"
            )
    raise ValueError(f"hobbies cannot be read from {source.format!r}")


def read_activity(spark: SparkSession, source: Source) -> Export:
    """Read the user activity documents from ``parquet`` or ``jsonl``."""
    match source.format:
        case "parquet":
            return _read_parquet_export(spark, source, ACTIVITY_SCHEMA)
        case "jsonl":
            export = Export(
                read_json_lines(spark, source.path),
                list_skipped_files(spark, source.path, "jsonl"),
            )
            return _assign_seq(export, "file_name", "line_no")
    raise ValueError(f"activity cannot be read from {source.format!r}")


def _read_parquet_export(spark: SparkSession, source: Source, schema: str) -> Export:
    return Export(rebalance_file_scan(spark.read.schema(schema).parquet(source.path)))


def _assign_seq(export: Export, file_col: str, position_col: str) -> Export:
    """Assign ``seq`` using a disjoint range per file. Only the file names are sorted, not the records."""
    files = number_rows(
        export.records.groupBy(file_col).agg(F.max(position_col).alias("last_place")),
        [file_col],
        "rank",
    )
    stride = files.agg(F.max("last_place")).first()[0] or 0
    offsets = broadcast_if_small(
        files.select(file_col, ((col("rank") - 1) * stride).alias("seq"))
    )
    numbered = lookup_join(export.records, offsets, file_col).withColumn(
        "seq", col("seq") + col(position_col)
    )
    return Export(numbered, export.refused_files)
