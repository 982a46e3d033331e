"""Parse and normalize e-mails, names, phone numbers and addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    when,
)

from matchlake.functions.text import (
    WHITESPACE_CHARS,
    extract_comma_field,
    empty_to_null,
    normalize_text,
)

# A single-line street name, then the last word, which is treated as the house number even if it is not numeric.
STREET_AND_NUMBER_PATTERN = (
    rf"^([^\n]*[^{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]++([^{WHITESPACE_CHARS}]++)\z"
)
# Four or five decimal digits in any Unicode script.
POSTAL_CODE_PATTERN = r"^\p{Nd}{4,5}\z"


def email_key(email: Column | str) -> Column:
    """Normalize an e-mail for use as a join key. Blank e-mails become null, so they never match."""
    return normalize_text(email)


def phone_digits(phone: Column | str) -> Column:
    """Extract all decimal digits in order, or null if there are none. Multiple numbers in a cell are concatenated."""
    return empty_to_null(regexp_replace(phone, r"\P{Nd}+", ""))


def nullify_placeholder_phone(digits: Column) -> Column:
    """Replace all-zero phone numbers with null. Users enter these to bypass a required field."""
    return when(digits.rlike("[^0]"), digits)


def name_parts(name: Column | str) -> list[Column]:
    """Split "surname, first name" into ``nachname`` and ``vorname``. Extra fields, such as a title, are dropped."""
    return [
        extract_comma_field(name, 0).alias("nachname"),
        extract_comma_field(name, 1).alias("vorname"),
    ]


def address_parts(address: Column | str) -> list[Column]:
    """Split "street number, postal code, town" into ``strasse``, ``hausnummer``, ``plz`` and ``ort``."""
    street_line = extract_comma_field(address, 0)
    street, house_number = (
        empty_to_null(regexp_extract(street_line, STREET_AND_NUMBER_PATTERN, group))
        for group in (1, 2)
    )
    return [
        coalesce(street, street_line).alias("strasse"),
        house_number.alias("hausnummer"),
        regexp_substr(extract_comma_field(address, 1), lit(POSTAL_CODE_PATTERN)).alias(
            "plz"
        ),
        extract_comma_field(address, 2).alias("ort"),
    ]
