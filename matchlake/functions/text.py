"""Whitespace stripping and case normalization for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    rlike,
    split,
    substring,
    when,
)

# For use in a character class: Unicode White_Space plus the separators U+001C to U+001F.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` only removes ASCII spaces."""
    return regexp_extract(
        text, f"(?s)[^{WHITESPACE_CHARS}](?:.*[^{WHITESPACE_CHARS}])?", 0
    )


def has_content(text: Column | str) -> Column:
    """Return true if the text contains a non-whitespace character."""
    return rlike(text, lit(f"[^{WHITESPACE_CHARS}]"))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return empty_to_null(strip(text))


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only text with null. Other text is unchanged, including its padding."""
    return when(has_content(text), text)


def normalize_text(text: Column | str) -> Column:
    """Strip and lower-case the text, returning null if it is blank. Accents are preserved.

    Text with visible ASCII at both ends, like nearly every e-mail, needs no stripping and skips the regex.
    """
    text = (col(text) if isinstance(text, str) else text).cast("string")
    last_byte = substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(lit(b"!"), lit(b"~"))
    return lower(when(is_stripped, text).otherwise(strip_to_null(text)))


def extract_comma_field(text: Column | str, index: int) -> Column:
    """Return the stripped field at ``index`` of comma-separated text, or null if it is missing or blank."""
    return strip_to_null(get(split(text, ","), index))
