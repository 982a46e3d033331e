"""Parse lists of weighted hobbies, such as ``Rudern %80%; Brot backen %5%;``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import arrays_zip, coalesce, lit, regexp_extract_all

from matchlake.functions.text import WHITESPACE_CHARS


def hobby_ratings(cell: Column | str, signed: bool = False) -> Column:
    """Parse the cell's ``name %weight%`` tokens into an array of (hobby_name, weight), preserving order.

    Malformed tokens are dropped, and so are negative weights unless ``signed`` is set. A weight that
    overflows an int or uses non-ASCII digits becomes null, so that validation can reject it.
    """
    whitespace = f"[{WHITESPACE_CHARS}]*+"
    name = rf"[^;\n]*[^;{WHITESPACE_CHARS}]"
    digits = r"-?\p{Nd}++" if signed else r"\p{Nd}++"
    token_pattern = lit(
        rf"(?:\A|;){whitespace}({name}){whitespace}%({digits})%{whitespace}(?=;|\z)"
    )
    names, weights = (
        regexp_extract_all(coalesce(cell, lit("")), token_pattern, group)
        for group in (1, 2)
    )
    return arrays_zip(names, weights).try_cast(
        "array<struct<hobby_name: string, weight: int>>"
    )
