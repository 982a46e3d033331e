"""Shared file reader utilities for decoding on executors, rejecting files and preserving record order."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from matchlake.operators.frames import literal_frame
from matchlake.operators.joins import broadcast_if_small, lookup_join
from matchlake.storage.files import file_sizes
from matchlake.storage.scratch import materialize

ROWS_PER_BATCH = 10_000
# File extensions for each format, followed by the supported formats for each export.
FILE_EXTENSIONS = {
    "xlsx": (".xlsx",),
    "csv": (".csv",),
    "xml": (".xml",),
    "jsonl": (".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz", ".ndjson.gz"),
}
_EXPORT_FORMAT_GROUPS = (("xlsx", "csv"), ("xml",), ("jsonl",))

Decoder = Callable[[BinaryIO], Iterator[tuple[int, Sequence[str | None]]]]


@dataclass(frozen=True)
class Export:
    """An export's records, plus (file_name, reason) for each file that was rejected entirely."""

    records: DataFrame
    refused_files: DataFrame | None = None


def build_file_glob(file_format: str) -> str:
    """Build a glob that matches the format's file extensions case-insensitively."""
    patterns = (
        "".join(f"[{c}{c.upper()}]" for c in extension)
        for extension in FILE_EXTENSIONS[file_format]
    )
    return f"*{{{','.join(patterns)}}}"


def list_skipped_files(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    """Return (file_name, reason) for each folder entry skipped by a scan for ``file_format``.

    Excludes marker files such as ``_SUCCESS`` and files from the other two exports, which may share the folder.
    """
    other_formats = [
        fmt
        for formats in _EXPORT_FORMAT_GROUPS
        if file_format not in formats
        for fmt in formats
    ]
    other_extensions = tuple(
        extension for fmt in other_formats for extension in FILE_EXTENSIONS[fmt]
    )

    def get_skip_reason(name: str, size: int | None) -> str | None:
        is_hidden = name.startswith(("_", "."))
        if size is None or not name.endswith(FILE_EXTENSIONS[file_format]):
            return (
                None
                if is_hidden or name.endswith(other_extensions)
                else f"not a file of the format {file_format}"
            )
        if is_hidden:
            return "hidden by its name"
        return None if size else "empty file"

    reasons = {
        name: get_skip_reason(name.lower(), size)
        for name, size in file_sizes(spark, folder).items()
    }
    skipped_files = [
        {"file_name": name, "reason": reason}
        for name, reason in reasons.items()
        if reason
    ]
    return literal_frame(spark, skipped_files, "file_name string, reason string")


def decode_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    decode: Decoder,
    columns: Sequence[str],
    include_files: Sequence[str] | None = None,
) -> Export:
    """Decode all files of a format, or only those in ``include_files``, into (file_name, place, *columns).

    ``decode`` yields each record's position in the file and its string values. If it raises ``ValueError``,
    the entire file is rejected, including any records already yielded. Records are streamed in batches
    during decoding, so only the file's raw bytes have to fit in memory.
    """
    string_fields = [(column, pa.string()) for column in (*columns, "reason")]
    schema = pa.schema(
        [("file_name", pa.string()), ("place", pa.int64()), *string_fields]
    )

    def decode_file(file_name: str, content: bytes) -> Iterator[tuple]:
        try:
            for position, values in decode(io.BytesIO(content)):
                yield file_name, position, *values, None
        except ValueError as error:
            yield file_name, None, *[None] * len(columns), str(error)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(
                batch["file_name"], batch["content"], strict=True
            ):
                for rows in batched(
                    decode_file(file_name.as_py(), content.as_py()), ROWS_PER_BATCH
                ):
                    yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    raw_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", build_file_glob(file_format))
        .load(folder)
    )
    if include_files is not None:
        raw_files = raw_files.filter(scanned_file_name().isin(*include_files))
    ddl = "file_name string, place bigint, " + ", ".join(
        f"{column} string" for column, _ in string_fields
    )
    within_limit = col("length") <= int(
        spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    )
    oversized = raw_files.filter(~within_limit).select(
        scanned_file_name(), lit("too large to be read by one task")
    )
    decoded = materialize(
        raw_files.filter(within_limit)
        .select(scanned_file_name(), "content")
        .mapInArrow(decode_batches, ddl)
    )
    rejected = materialize(
        decoded.filter("reason IS NOT NULL").select("file_name", "reason")
    )
    rejected_names = broadcast_if_small(rejected.select("file_name"))
    records = lookup_join(
        decoded.drop("reason"), rejected_names, "file_name", "left_anti"
    )
    return Export(
        records,
        rejected.union(oversized).union(list_skipped_files(spark, folder, file_format)),
    )


def scanned_file_name() -> Column:
    """Return each row's source file name as ``file_name``, decoding the percent-encoded name that Spark reports."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def scan_position() -> list[Column]:
    """Return ``file_name``, ``split`` and ``line`` (consecutive within a split, from an arbitrary offset)."""
    split = col("_metadata.file_block_start").alias("split")
    return [scanned_file_name(), split, monotonically_increasing_id().alias("line")]


def number_within_files(df: DataFrame, output_col: str) -> DataFrame:
    """Convert the ``scan_position`` columns of a materialized DataFrame to a file name and 1-based per-file row number.

    Only one summary row per split is sorted, which avoids shuffling the data rows.
    """
    splits = df.groupBy("file_name", "split").agg(
        count("*").alias("size"), F.max("line").alias("last_line")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = materialize(
        splits.select(
            "file_name", "split", (cumulative_count - col("last_line")).alias("shift")
        )
    )
    with_offsets = lookup_join(df, broadcast_if_small(offsets), ["file_name", "split"])
    return with_offsets.withColumn(output_col, col("line") + col("shift")).drop(
        "split", "line", "shift"
    )
