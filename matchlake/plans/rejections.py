"""Outcomes and reasons for rejected requests.

A request is *skipped* if it references an unknown user, and *quarantined* if it violates a model constraint.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, when


def rejection(skip: Mapping[str, Column], quarantine: Mapping[str, Column]) -> Column:
    """Build the ``rejection`` column: (outcome, reason) for the first matching condition, or null if none match."""
    candidates = [
        when(
            condition,
            struct(lit(outcome).alias("outcome"), lit(reason).alias("reason")),
        )
        for outcome, conditions in (("skipped", skip), ("quarantined", quarantine))
        for reason, condition in conditions.items()
    ]
    return coalesce(*candidates).alias("rejection")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows, with ``outcome`` and ``reason`` columns."""
    return (
        validated.filter("rejection IS NOT NULL")
        .select("*", "rejection.*")
        .drop("rejection")
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("rejection IS NULL").drop("rejection")
