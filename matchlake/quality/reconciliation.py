"""Pre-merge reconciliation of the three exports and the stored users."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    least,
    max_by,
    posexplode,
    regexp_extract,
    when,
    zeroifnull,
)

from matchlake.functions.contact import email_key
from matchlake.functions.sketches import estimate_union_cardinality, distinct_sketch
from matchlake.functions.text import empty_to_null
from matchlake.model import Tables
from matchlake.operators.frames import literal_frame
from matchlake.operators.joins import lookup_join
from matchlake.sources.activity import parse_documents
from matchlake.sources.people import (
    DOCS,
    SHEET,
    SOURCES,
    STORED,
    XML,
    get_person_records,
)
from matchlake.storage.scratch import materialize

COMPARED_FIELDS = ("nachname", "vorname", "telefonnummer")


def count_emails_by_source(inputs: Tables) -> DataFrame:
    """Count each email's occurrences per source and add ``origin``, the first source that would create its user."""
    owner_sources = {"sheet_rows": SHEET, "xml_records": XML, "owned_docs": DOCS}
    source_by_column = {
        **owner_sources,
        "times_targeted": "target",
        "stored_users": STORED,
    }

    # Extract the owner (index 0) and all targets in a single pass over the documents.
    targets = [
        coalesce(emails, array())
        for emails in ("doc.likes.liked_email", "doc.messages.receiver_email")
    ]
    exploded = parse_documents(inputs["activity_docs"]).select(
        posexplode(concat(array("doc._id"), *targets))
    )
    doc_emails = exploded.select(
        when(col("pos") == 0, DOCS).otherwise("target").alias("source"),
        email_key("col").alias("email"),
    )
    occurrences = (
        get_person_records(inputs, SHEET, XML, STORED)
        .select("source", "email")
        .unionByName(doc_emails)
    )

    counts = occurrences.groupBy("email").agg(
        *(
            count_if(col("source") == source).alias(column)
            for column, source in source_by_column.items()
        )
    )
    origin = (
        when(col("stored_users") > 0, STORED)
        .when(col("sheet_rows") > 0, SHEET)
        .when(col("xml_records") > 0, XML)
        .otherwise("activity_only")
    )
    return counts.filter("email IS NOT NULL").withColumn("origin", origin)


def find_field_conflicts(inputs: Tables) -> DataFrame:
    """Return one row per email and field where the latest non-null values differ across exports."""
    source_by_column = {"sheet_value": SHEET, "xml_value": XML, "doc_value": DOCS}
    records = get_person_records(inputs, *source_by_column.values())
    unpivoted = records.unpivot(
        ["source", "record_id", "email"], list(COMPARED_FIELDS), "field", "value"
    ).dropna()
    latest_values = unpivoted.groupBy("email", "field").agg(
        *(
            max_by("value", when(col("source") == source, col("record_id"))).alias(
                column
            )
            for column, source in source_by_column.items()
        )
    )
    return latest_values.filter(least(*source_by_column) != greatest(*source_by_column))


def find_near_miss_emails(inputs: Tables) -> DataFrame:
    """Find emails that the XML load would insert as new users but that differ from a known email only by domain."""
    records = get_person_records(inputs, XML, SHEET, STORED)
    emails = records.groupBy("email").agg(
        bool_or(col("source") != XML).alias("known"),
        F.min("record_id").alias("first_seq"),
    )
    emails = materialize(
        emails.withColumn(
            "local_name", empty_to_null(regexp_extract("email", "(?s)^(.*)@", 1))
        )
    )
    candidates = (
        emails.filter("known")
        .groupBy("local_name")
        .agg(
            F.min("email").alias("candidate_email"), count("*").alias("candidate_count")
        )
    )
    matches = lookup_join(emails.filter("NOT known"), candidates, "local_name", "inner")
    return matches.select("email", "candidate_email", "candidate_count", "first_seq")


def estimate_source_overlap(inputs: Tables) -> DataFrame:
    """Return the record count and approximate distinct person count for each combination of sources.

    Each source is read once into a HyperLogLog sketch. Combinations are estimated by merging those four sketches.
    """
    records = get_person_records(inputs)
    sketches = records.groupBy("source").agg(
        count("email").alias("records"), distinct_sketch("email").alias("people")
    )
    combination_rows = [
        {"sources": "+".join(combination), "source": source}
        for size in range(1, len(SOURCES) + 1)
        for combination in combinations(sorted(SOURCES), size)
        for source in combination
    ]
    return (
        literal_frame(
            records.sparkSession, combination_rows, "sources string, source string"
        )
        .join(sketches, "source", "left")
        .groupBy("sources")
        .agg(
            zeroifnull(F.sum("records")).alias("record_count"),
            estimate_union_cardinality("people").alias("approx_people"),
        )
    )
