"""Schemas for manual staff reviews of reported accounts and ambiguous record pairs."""

DECISION_SCHEMA = (
    "decision_id bigint, nutzer_id bigint, verdict string, decided_at timestamp"
)
# Two of the four record ID columns are populated and identify the pair.
REVIEW_SCHEMA = "review_id bigint, nutzer_id bigint, sheet_seq bigint, xml_seq bigint, doc_seq bigint, same_person boolean"
