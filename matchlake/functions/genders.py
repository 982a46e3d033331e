"""Map free-text gender and interest cells to labels in the gender table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, when

from matchlake.functions.text import normalize_text

Synonyms = Mapping[str, Sequence[str]]

# Maps each canonical label to its lower-case spellings.
GENDER_SYNONYMS: Synonyms = {
    "männlich": ("m", "männl.", "männlich", "mannlich"),
    "weiblich": ("w", "weibl.", "weiblich"),
    "nonbinary": ("nb", "nonbinary", "non-binary"),
}
# Placeholder strings that are treated as null.
NULL_WORDS = ("none", "null")
# Spellings of an interest in both men and women, and the labels they map to.
BOTH_SPELLINGS = ("mw", "männlich/weiblich", "männlich weiblich")
BOTH_LABELS = ("männlich", "weiblich")


def gender_label(cell: Column | str, synonyms: Synonyms = GENDER_SYNONYMS) -> Column:
    """Map a gender cell to its canonical label. Unknown values are normalized and used as their own label."""
    normalized = normalize_text(cell)
    label = when(normalized.isin(*NULL_WORDS), None)
    for canonical_label, spellings in synonyms.items():
        label = label.when(normalized.isin(*spellings), canonical_label)
    return label.otherwise(normalized)


def interest_labels(cell: Column | str, synonyms: Synonyms = GENDER_SYNONYMS) -> Column:
    """Map an interest cell to an array of zero, one or two labels. Unknown values are never split."""
    single_label = array_compact(array(gender_label(cell, synonyms)))
    return when(
        normalize_text(cell).isin(*BOTH_SPELLINGS), lit(list(BOTH_LABELS))
    ).otherwise(single_label)
