"""Predefined queries for inspecting a data folder's exports as the load jobs parse them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get, isnotnull, posexplode, size

from matchlake.functions.text import empty_to_null
from matchlake.functions.times import parse_time
from matchlake.sources.activity import element_count, parse_documents, unnest_elements
from matchlake.sources.data_folder import DataFolder
from matchlake.sources.hobby_xml import parse_hobby_records
from matchlake.sources.ingest import DOCUMENTS, ingest_documents
from matchlake.sources.sheet import cleaned_sheet_columns


def clean_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned email, names, phone digits and birth date for each sheet row.

    No rows are rejected here, so the results can be reviewed before a load. Unparseable values become null.
    """
    cleaned_df = _read_cleaned_sheet(spark, data_dir)
    return cleaned_df.select(
        "seq", "email", "nachname", "vorname", "telefonnummer", "geburtsdatum"
    )


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sheet row's address into street, house number, postal code and town.

    The sheet stores them in one cell. If a comma is missing, the remaining parts are null rather than inferred.
    """
    return _read_cleaned_sheet(spark, data_dir).select(
        "seq", "strasse", "hausnummer", "plz", "ort"
    )


def normalize_gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized gender label and up to two interest labels for each sheet row.

    Known spellings map to a canonical label. Other values are kept as separate labels so that no identity is lost.
    """
    interests = [
        get("interests", index).alias(f"interest_{index + 1}") for index in range(2)
    ]
    return _read_cleaned_sheet(spark, data_dir).select("seq", "geschlecht", *interests)


def parse_hobby_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the sheet's hobby ratings into one row per rating, with its position in the cell.

    Duplicates and out-of-range weights are kept for the load job to handle.
    """
    ratings_df = _read_cleaned_sheet(spark, data_dir).select(
        "seq", posexplode("ratings").alias("index", "rating")
    )
    return ratings_df.select("seq", (col("index") + 1).alias("pos"), "rating.*")


def read_hobby_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email, names, hobbies and ``readable`` flag for each XML record.

    Malformed records are flagged and do not fail the job.
    """
    records_df = parse_hobby_records(DataFolder(spark, data_dir)["hobby_xml"])
    return records_df.select("seq", "readable", *hobby_record_columns())


def read_activity_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner, timestamps, array lengths and ``readable`` flag for each user document.

    The documents are ingested into a typed table, and malformed lines are quarantined.
    """
    data_folder = DataFolder(spark, data_dir)
    return ingest_documents(data_folder.source("activity_docs"), data_folder.sandbox())[
        DOCUMENTS
    ].select(
        "seq",
        isnotnull("doc").alias("readable"),
        col("doc._id").alias("owner_email"),
        "doc.name",
        "doc.phone",
        element_count("doc.friends").alias("friend_count"),
        element_count("doc.likes").alias("like_count"),
        element_count("doc.messages").alias("message_count"),
        parse_time(col("doc.createdAt")).alias("created_at"),
        parse_time(col("doc.updatedAt")).alias("updated_at"),
    )


def unnest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the user documents into one row per like or message, with its position and parsed timestamp.

    The position is kept because the load job uses it to choose between duplicates.
    """
    elements_df = unnest_elements(
        parse_documents(DataFolder(spark, data_dir)["activity_docs"])
    )
    return elements_df.select(
        "kind",
        "seq",
        "pos",
        "owner_email",
        "target_email",
        "body",
        "zeitstempel",
        "conversation_id",
        "bad_time",
    )


def hobby_record_columns() -> list[Column | str]:
    """Return columns that flatten a parsed XML record, including a hobby count and ``|``-delimited hobbies."""
    delimited_hobbies = empty_to_null(array_join("hobbies", "|"))
    return [
        "email",
        "nachname",
        "vorname",
        size("hobbies").alias("hobby_count"),
        delimited_hobbies.alias("hobbies"),
    ]


def _read_cleaned_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir)["profile_sheet"].select(
        "seq", *cleaned_sheet_columns()
    )
