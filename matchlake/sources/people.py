"""Normalize person records from the four sources into a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from matchlake.functions.contact import email_key, name_parts, phone_digits
from matchlake.model import MASTER_DATA, Tables
from matchlake.operators.frames import union_all
from matchlake.sources.activity import parse_documents
from matchlake.sources.hobby_xml import parse_hobby_records
from matchlake.sources.sheet import cleaned_sheet_columns

SHEET, XML, DOCS, STORED = SOURCES = ("sheet", "xml", "docs", "stored")


def get_person_records(inputs: Tables, *sources: str) -> DataFrame:
    """Return (source, record_id, email, master data) for each readable record in ``sources`` (default: all).

    ``record_id`` is the record's ``seq`` or the user ID, and ``email`` is the email key. No validation is applied.
    """
    source_dfs = (
        _get_source_records(inputs, source).withColumn("source", lit(source))
        for source in sources or SOURCES
    )
    return union_all(source_dfs, fill_missing=True).withColumnRenamed(
        "seq", "record_id"
    )


def _get_source_records(inputs: Tables, source: str) -> DataFrame:
    if source == SHEET:
        return (
            inputs["profile_sheet"]
            .select("seq", *cleaned_sheet_columns())
            .select("seq", "email", *MASTER_DATA)
        )
    if source == XML:
        return (
            parse_hobby_records(inputs["hobby_xml"])
            .filter("readable")
            .select("seq", "email", "nachname", "vorname")
        )
    if source == DOCS:
        documents_df = parse_documents(inputs["activity_docs"]).filter(
            "doc IS NOT NULL"
        )
        phone = phone_digits("doc.phone").alias("telefonnummer")
        return documents_df.select(
            "seq", email_key("doc._id").alias("email"), *name_parts("doc.name"), phone
        )
    if source == STORED:
        return inputs["nutzer"].select(
            col("id").alias("seq"), email_key("email").alias("email"), *MASTER_DATA
        )
    raise ValueError(f"unknown source {source!r}")
