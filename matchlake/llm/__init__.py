"""Text corpus preparation for language model training: deduplication, filtering, scoring, search and mixing.

Nothing else in the library depends on this package. Its operators handle edge cases consistently:

- Documents are keyed by an integer ``doc_id``. Rows with a null ``doc_id`` are ignored.
- Rows with the same ``doc_id`` are deduplicated, keeping the lexicographically greatest text. Identical texts with
  different IDs are separate documents.
- Null text is treated as an empty string. Texts are never truncated.
- An empty input produces an empty result with the usual schema.
- Columns that an operator does not reference never affect it. Filters pass them through unchanged.
"""
