"""The activity export: one JSON document per user, with arrays of friends, likes and messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    get_json_object,
    inline_outer,
    isnull,
    lit,
    regexp_extract,
    struct,
    timestamp_millis,
    transform,
    when,
)

from matchlake.functions.times import parse_time
from matchlake.operators.frames import evaluate_once
from matchlake.sources.file_scan import (
    build_file_glob,
    number_within_files,
    scan_position,
)
from matchlake.storage.scratch import materialize_to_parquet

ACTIVITY_SCHEMA = "seq bigint, file_name string, doc_json string"
DOCUMENT_FIELDS = """
    _id: string, name: string, phone: string, createdAt: string, updatedAt: string,
    friends: array<string>,
    likes: array<struct<liked_email: string, status: string, timestamp: string>>,
    messages: array<struct<conversation_id: string, receiver_email: string, message: string, timestamp: string>>
"""

LIKE = "like"
MESSAGE = "message"

_TYPED_NUMBER = r'\A\{\s*"\$number(?:Long|Int)"\s*:\s*"(-?[0-9]+)"\s*}\z'
# Covers years 1 through 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_END_SENTINEL = "matchlake_end_of_line"
_ENVELOPE_SCHEMA = f"items array<struct<{DOCUMENT_FIELDS}, {_END_SENTINEL}: boolean>>, _corrupt_record string"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def parse_documents(lines: DataFrame) -> DataFrame:
    """Replace ``doc_json`` with the parsed struct ``doc``, keeping malformed input in ``unreadable_json``.

    A line is valid if it contains exactly one well-formed object whose values have the declared types.
    ``from_json`` ignores trailing content after the first value, so each line is wrapped in an array
    with a sentinel as its second element, which the parser must reach.
    """
    wrapped = concat(
        lit('{"items":['), "doc_json", lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    parsed = evaluate_once(
        lines, "_envelope", from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON)
    )
    reached_sentinel = (array_size("_envelope.items") == 2) & get("_envelope.items", 1)[
        _END_SENTINEL
    ]
    is_valid = isnull("_envelope._corrupt_record") & reached_sentinel
    document = when(is_valid, get("_envelope.items", 0))
    return parsed.select(
        *(column for column in lines.columns if column != "doc_json"),
        document.alias("doc"),
        when(document.isNull(), col("doc_json")).alias("unreadable_json"),
    )


def element_count(array: Column | str) -> Column:
    """Return the size of a document's array field, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))


def unnest_elements(
    documents: DataFrame, time_formats: Sequence[str] = (), keep_empty: bool = False
) -> DataFrame:
    """Explode parsed ``documents`` into one row per like or message, dropping the ``doc`` column.

    Adds kind, pos (1-based array index), owner_email, target_email, body, conversation_id, time_text,
    zeitstempel and bad_time, which flags a non-empty but unparseable timestamp. ``bad_number`` holds the raw text
    of an unparseable conversation ID. Timestamps and IDs may use MongoDB Extended JSON wrappers. With
    ``keep_empty``, a document with no likes or messages produces one row with a null kind.
    """

    def normalize_array(
        array_field: str, kind: str, target_field: str, body_field: str
    ) -> Column:
        def normalize_element(item: Column, index: Column) -> Column:
            conversation_id = (
                item["conversation_id"] if kind == MESSAGE else lit(None).cast("string")
            )
            return struct(
                lit(kind).alias("kind"),
                (index + 1).alias("pos"),
                item[target_field].alias("target_email"),
                item[body_field].alias("body"),
                item["timestamp"].alias("time_text"),
                conversation_id.alias("conversation_id"),
            )

        return coalesce(transform(f"doc.{array_field}", normalize_element), F.array())

    elements = concat(
        normalize_array("likes", LIKE, "liked_email", "status"),
        normalize_array("messages", MESSAGE, "receiver_email", "message"),
    )
    passthrough_columns = [column for column in documents.columns if column != "doc"]
    nested = documents.select(
        *passthrough_columns,
        col("doc._id").alias("owner_email"),
        elements.alias("_elements"),
    )
    exploded = nested.select(
        *passthrough_columns, "owner_email", inline_outer("_elements")
    )
    if not keep_empty:
        exploded = exploded.filter("kind IS NOT NULL")
    raw_conversation_id = col("conversation_id")
    parsed = exploded.withColumns(
        {
            "zeitstempel": _parse_timestamp(col("time_text"), time_formats),
            "conversation_id": _parse_integer(raw_conversation_id),
            "bad_number": when(
                _parse_integer(raw_conversation_id).isNull(), raw_conversation_id
            ),
        }
    )
    return parsed.withColumn(
        "bad_time", expr("zeitstempel IS NULL AND coalesce(time_text, '') <> ''")
    )


def _parse_integer(value: Column) -> Column:
    """Parse an integer formatted as 36, "36" or {"$numberLong": "36"}. Return null if invalid."""
    return (
        when(value.startswith("{"), regexp_extract(value, _TYPED_NUMBER, 1))
        .otherwise(value)
        .try_cast("bigint")
    )


def _parse_timestamp(value: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp string, or {"$date": ...} wrapping an ISO string or epoch millis. Return null if invalid."""
    date_value = get_json_object(value, "$['$date']")
    millis = when(~value.rlike(r'"\$date"\s*:\s*"'), _parse_integer(date_value))
    json_timestamp = coalesce(
        parse_time(date_value),
        timestamp_millis(when(millis.between(*_EPOCH_MILLIS_RANGE), millis)),
    )
    return when(value.startswith("{"), json_timestamp).otherwise(
        parse_time(value, formats)
    )


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return (file_name, line_no, doc_json) for each non-empty line in a folder's JSON Lines files."""
    raw_lines = spark.read.text(folder, pathGlobFilter=build_file_glob("jsonl"))
    lines = number_within_files(
        materialize_to_parquet(raw_lines.select(*scan_position(), "value")), "line_no"
    )
    return lines.filter("value <> ''").select(
        "file_name", "line_no", col("value").alias("doc_json")
    )
