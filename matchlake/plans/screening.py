"""Validate source records before merging.

Each record is validated independently and rejected in full, even if the merge would have superseded it. Its
interests, hobbies and ratings are rejected with it, so a rejection never leaves orphaned rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    col,
    exists,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from matchlake.errors import LoadAbortedError
from matchlake.functions.genders import GENDER_SYNONYMS, Synonyms
from matchlake.functions.rules import exceeds_max_length, matching_condition_names
from matchlake.model import GENDERS, HOBBIES, MAX_RATING, MIN_RATING, USERS
from matchlake.operators.frames import evaluate_once
from matchlake.privacy.suppression import get_suppression_key, drop_suppressed_rows
from matchlake.privacy.traces import redact_unparseable_records
from matchlake.sources.file_scan import Export
from matchlake.sources.hobby_xml import parse_hobby_records
from matchlake.sources.ingest import REJECTED_FILES
from matchlake.sources.sheet import cleaned_sheet_columns
from matchlake.storage.scratch import materialize_to_parquet
from matchlake.storage.store import Draft
from matchlake.storage.tally import WriteMetrics

SHEET_QUARANTINE = "profile_sheet_quarantine"
XML_QUARANTINE = "hobby_xml_quarantine"

MAX_GENDER_LENGTH = GENDERS.max_lengths["geschlechtsidentitaet"]
MAX_HOBBY_LENGTH = HOBBIES.max_lengths["hobby_name"]


class OnViolation(StrEnum):
    """How a load handles invalid records: abort without changes, or quarantine them and continue."""

    FAIL = "fail"
    QUARANTINE = "quarantine"


def validate_sheet(
    sheet: DataFrame, signed: bool = False, synonyms: Synonyms = GENDER_SYNONYMS
) -> DataFrame:
    """Return the cleaned sheet rows with their violated ``rules`` and, for invalid rows, the raw ``record``."""
    cleaned = evaluate_once(
        sheet, "_cleaned", struct(*cleaned_sheet_columns(signed, synonyms))
    )
    too_long = (
        exceeds_max_length({**USERS.max_lengths, "geschlecht": MAX_GENDER_LENGTH})
        | _any_exceeds_length("interests", MAX_GENDER_LENGTH)
        | _any_exceeds_length("ratings.hobby_name", MAX_HOBBY_LENGTH)
    )
    bad_weight = exists(
        "ratings.weight",
        lambda weight: weight.isNull() | ~weight.between(MIN_RATING, MAX_RATING),
    )
    return _apply_validation_rules(
        cleaned.select("seq", "_cleaned.*", struct(*sheet.columns).alias("record")),
        {
            "missing_email": isnull("email"),
            "too_long": too_long,
            "bad_weight": bad_weight,
        },
    )


def validate_hobby_records(records: DataFrame) -> DataFrame:
    """Return the parsed XML records with ``rules`` and ``record`` columns, as in ``validate_sheet``."""
    fields = ("email", "nachname", "vorname")
    parsed = parse_hobby_records(records).select(
        "seq", "readable", *fields, "hobbies", struct(*records.columns).alias("record")
    )
    too_long = exceeds_max_length(
        {name: USERS.max_lengths[name] for name in fields}
    ) | _any_exceeds_length("hobbies", MAX_HOBBY_LENGTH)
    readable = col("readable")
    return _apply_validation_rules(
        parsed,
        {
            "unreadable": ~readable,
            "missing_email": readable & isnull("email"),
            "too_long": too_long,
        },
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the cleaned values of the records that pass validation."""
    return validated.filter("size(rules) = 0").drop("rules", "record")


def get_invalid_records(validated: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with the ``rules`` they violate."""
    return validated.filter("size(rules) > 0").select("record.*", "rules")


def accept_valid_records(
    draft: Draft, validated: DataFrame, quarantine_name: str, on_violation: OnViolation
) -> DataFrame:
    """Quarantine or abort on invalid records and return the valid ones, cleaned and materialized for reuse.

    Records of people on the suppression list are neither accepted nor rejected, regardless of any violations.
    """
    metrics = WriteMetrics(records=F.count("*"))
    source = quarantine_name.removesuffix("_quarantine")
    materialized = materialize_to_parquet(
        validated.withColumn("_number", monotonically_increasing_id()), metrics
    )
    validated = drop_suppressed_rows(
        draft,
        materialized,
        source,
        ("_number", metrics.figures["records"]),
        owner="email",
    ).drop("_number")
    quarantine_or_abort(
        draft, get_invalid_records(validated), quarantine_name, on_violation
    )
    return accepted(validated)


def accept_valid_files(
    draft: Draft, export: Export, on_violation: OnViolation
) -> DataFrame:
    """Quarantine or abort on rejected files and return the records from the remaining files."""
    if export.refused_files is not None:
        quarantine_or_abort(
            draft,
            export.refused_files,
            REJECTED_FILES,
            on_violation,
            rules=array(lit("refused_file")),
        )
    return export.records


def quarantine_or_abort(
    draft: Draft,
    invalid_records: DataFrame,
    quarantine_name: str,
    on_violation: OnViolation,
    rules: Column | str = "rules",
) -> None:
    """Add any ``invalid_records`` to the quarantine report or raise ``LoadAbortedError``, per ``on_violation``.

    Stores with a suppression list redact the text of unparseable records, since it could belong to anyone.
    """
    if OnViolation(on_violation) is OnViolation.QUARANTINE:
        draft.report(
            quarantine_name,
            (
                redact_unparseable_records(invalid_records)
                if get_suppression_key(draft)
                else invalid_records
            ),
        )
    else:
        abort_on_violations(invalid_records, rules)


def abort_on_violations(
    invalid_records: DataFrame, rules: Column | str = "rules"
) -> None:
    """Raise ``LoadAbortedError`` with violation counts per rule if there are any invalid records."""
    combinations = invalid_records.groupBy(rules).count().collect()
    if combinations:
        counts = Counter()
        for rule_names, count in combinations:
            counts.update(dict.fromkeys(rule_names, count))
        raise LoadAbortedError(sum(count for _, count in combinations), counts)


def _apply_validation_rules(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    validated = df.withColumn("rules", matching_condition_names(violation_conditions))
    return validated.withColumn("record", when(size("rules") > 0, col("record")))


def _any_exceeds_length(array_column: str, limit: int) -> Column:
    return exists(array_column, lambda text: char_length(text) > limit)
