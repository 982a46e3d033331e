"""Parser for the hobby export: XML ``user`` elements with an email, a name and the user's hobbies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    from_xml,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    transform,
    when,
)

from matchlake.functions.contact import email_key, name_parts
from matchlake.functions.text import strip_to_null
from matchlake.operators.frames import evaluate_once

HOBBY_XML_SCHEMA = "seq bigint, file_name string, user_xml string"
HOBBIES_PER_RECORD = 5

# Declare every child as an array: we need the first occurrence of a repeated child, and Spark would keep the last.
_TEXT_ARRAY_TYPE = "array<struct<_VALUE: array<string>>>"
_USER_TYPE = f"struct<email: {_TEXT_ARRAY_TYPE}, name: {_TEXT_ARRAY_TYPE}, hobbies: array<struct<hobby: {_TEXT_ARRAY_TYPE}>>>"
_ENVELOPE = "matchlake-envelope"
_ENVELOPE_SCHEMA = f"user array<{_USER_TYPE}>, _corrupt_record string"
# With the default prefix, an attribute called "value" would be mistaken for the element's text.
_ENVELOPE_OPTIONS = {
    "attributePrefix": "@",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_CDATA = r"<!\[CDATA\[(.*?)]]>"
_COMMENT_OR_PI = (
    r"<!--(?>[\t\r\n\x20-\x{10ffff}]*?--)>|(?:\A<\?xml\s|<\?(?!(?i:xml)[\s?])).*?\?>"
)
_TAG_NAME = r"(?:user|email|name|hobbies|hobby)(?=[\s/>])"
_WRONG_CASE_TAG = rf"(</?)(?!{_TAG_NAME})((?i){_TAG_NAME})"
# The lookahead quickly skips plain text and lowercase tags.
_IRREGULAR_MARKUP = (
    f"(?s)(?=</?[a-z]*+[!?A-Z])(?:{_CDATA}|{_COMMENT_OR_PI}|{_WRONG_CASE_TAG})"
)
_PADDING = r"\s*+(?:<!\[CDATA\[]]>\s*+)*+"
# Checked on the raw XML: once comments become empty CDATA sections, a real one outside the root is indistinguishable.
_CDATA_OUTSIDE_ROOT = (
    rf"(?s)\A(?:\s|{_COMMENT_OR_PI})*+<!\[CDATA\[|]]>(?:\s|{_COMMENT_OR_PI})*+\z"
)
_SINGLE_USER_ELEMENT = (
    rf"(?s)\A{_PADDING}<user(?=[\s/>])(?:[^<]*/|.*</user\s*)>{_PADDING}\z"
)


def parse_hobby_records(
    records_df: DataFrame, max_hobbies: int = HOBBIES_PER_RECORD
) -> DataFrame:
    """Parse ``user_xml`` and add ``readable``, ``email``, ``nachname``, ``vorname`` and the ``hobbies`` array.

    Only the first ``max_hobbies`` elements of the ``hobbies`` wrapper are read; blanks and duplicates count toward
    the limit. A record that is not exactly one well-formed ``user`` element is flagged unreadable and has no values.
    """
    envelope = col("_envelope")
    is_readable = coalesce(
        envelope["_corrupt_record"].isNull() & (array_size(envelope["user"]) == 1),
        lit(False),
    )
    user = when(is_readable, get(envelope["user"], 0))
    hobby_elements = F.slice(get(user["hobbies"], 0)["hobby"], 1, max_hobbies)
    hobbies = array_compact(
        transform(hobby_elements, lambda hobby: strip_to_null(_text(hobby)))
    )
    return evaluate_once(records_df, "_envelope", _parse(col("user_xml"))).select(
        *records_df.columns,
        is_readable.alias("readable"),
        email_key(_text(get(user["email"], 0))).alias("email"),
        *name_parts(_text(get(user["name"], 0))),
        coalesce(hobbies, array()).alias("hobbies"),
    )


def _parse(xml: Column) -> Column:
    """Parse with ``from_xml``, working around its deviations from the XML standard.

    It matches tags case-insensitively, so wrong-case tag names are doubled to prevent a match. It splits text
    at comments, so comments are replaced with empty CDATA sections. It also ignores content after the root
    element, so the record is wrapped in an envelope element.
    """
    has_cdata_outside_root = xml.contains("<![CDATA[]]>") & xml.rlike(
        _CDATA_OUTSIDE_ROOT
    )
    normalized = when(
        ~has_cdata_outside_root,
        regexp_replace(xml, _IRREGULAR_MARKUP, "<![CDATA[$1]]>$2$3$3"),
    )
    wrapped = concat(
        lit(f"<{_ENVELOPE}>"),
        regexp_extract(normalized, _SINGLE_USER_ELEMENT, 0),
        lit(f"</{_ENVELOPE}>"),
    )
    return from_xml(wrapped, _ENVELOPE_SCHEMA, _ENVELOPE_OPTIONS)


def _text(element: Column) -> Column:
    return get(element["_VALUE"], 0)
