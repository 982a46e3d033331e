"""Evaluate automatic record linkage against manual reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    expr,
    isnull,
    when,
)

from matchlake.learning.evaluation import Evaluation, precision_and_recall
from matchlake.operators.joins import lookup_join
from matchlake.sources.people import DOCS, SHEET, STORED, XML
from matchlake.storage.scratch import materialize

# Maps each source to the review column that holds its record ID.
RECORD_COLUMNS = {
    STORED: "nutzer_id",
    SHEET: "sheet_seq",
    XML: "xml_seq",
    DOCS: "doc_seq",
}


def evaluate_links(identities: DataFrame, reviews: DataFrame) -> Evaluation:
    """Evaluate (source, record_id, person_id) rows, giving (review_id, sources, same_person, linked, outcome) per review.

    ``linked`` is null unless the review references exactly two records, both present in ``identities``. Reviews with a
    null ``linked`` or no decision are excluded from the metrics. Reviewers see only ambiguous pairs, so the metrics do
    not generalize to other pairs.
    """
    stack_args = ", ".join(
        f"'{source}', {column}" for source, column in RECORD_COLUMNS.items()
    )
    stack_expr = f"stack({len(RECORD_COLUMNS)}, {stack_args}) AS (source, record_id)"
    reviewed_records = reviews.selectExpr(
        "review_id", "same_person", stack_expr
    ).filter("record_id IS NOT NULL")
    pairs = (
        lookup_join(
            reviewed_records,
            identities.select("source", "record_id", "person_id"),
            ["source", "record_id"],
        )
        .groupBy("review_id", "same_person")
        .agg(
            array_join(array_sort(collect_set("source")), "+").alias("sources"),
            expr(
                "if(count(*) = 2 AND count(person_id) = 2, min(person_id) = max(person_id), NULL) AS linked"
            ),
        )
    )
    outcome = (
        when(isnull("linked"), "unknown_pair")
        .when(isnull("same_person"), "undecided")
        .when(col("linked") == col("same_person"), "confirmed")
        .when(col("linked"), "false_link")
        .otherwise("missed_link")
    )
    results = materialize(
        pairs.select(
            "review_id", "sources", "same_person", "linked", outcome.alias("outcome")
        )
    )
    return Evaluation(results, precision_and_recall(results, "linked", "same_person"))
