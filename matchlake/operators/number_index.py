"""A bitmap index from row number to value, compact enough to broadcast when a plain lookup table is far too large.

It suits runs of consecutive numbers, such as those from ``monotonically_increasing_id``. Each page covers 64 numbers
with a one-word bitmap of those that have a value and an array of the values. Unlike a Bloom filter, it is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
)

from matchlake.operators.bloom import MAX_FILTER_BYTES
from matchlake.storage.scratch import materialize

_PAGE_BITS = 6
_NUMBERS_PER_PAGE = 1 << _PAGE_BITS
# Broadcast overhead per page, excluding its values.
_PAGE_BYTES = 80
_VALUE_BYTES = {"boolean": 1, "tinyint": 1, "bigint": 8}


@dataclass(frozen=True)
class NumberIndex:
    """A bitmap index holding the number and value column names, and pages as (_page, _present, _values) rows."""

    number: str
    value: str
    pages: DataFrame

    @classmethod
    def of(
        cls, entries: DataFrame, key_space_size: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> NumberIndex | None:
        """Build an index from (number, value) rows, or return None if it could exceed ``max_bytes``.

        ``entries`` must have at most one row for each of the ``key_space_size`` possible numbers.
        """
        (number_column, _), (value_column, value_type) = entries.dtypes
        if (
            key_space_size
            * (_VALUE_BYTES[value_type] + _PAGE_BYTES / _NUMBERS_PER_PAGE)
            > max_bytes
        ):
            return None
        page, bit_mask = _place(number_column)
        values = sort_array(collect_list(struct(number_column, value_column)))[
            value_column
        ]
        pages = entries.groupBy(page.alias("_page")).agg(
            bit_or(bit_mask).alias("_present"), values.alias("_values")
        )
        return cls(number_column, value_column, materialize(pages))

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the indexed value with a broadcast join, avoiding a shuffle. A ``left`` join keeps unmatched rows."""
        page, bit_mask = _place(self.number)
        bitmap = col("_present")
        lower_bits_mask = bitwise_not(_shift_to_slot(-1, self.number))
        joined = df.join(
            broadcast(self.pages),
            (page == col("_page")) & (bitmap.bitwiseAND(bit_mask) != 0),
            how,
        )
        return joined.select(
            *df.columns,
            get("_values", bit_count(bitmap.bitwiseAND(lower_bits_mask))).alias(
                self.value
            ),
        )


def _place(number_column: str) -> tuple[Column, Column]:
    """Return a number's page index and its bit mask within that page's bitmap."""
    return shiftright(number_column, _PAGE_BITS), _shift_to_slot(1, number_column)


def _shift_to_slot(word: int, number_column: str) -> Column:
    bit_offset = col(number_column).bitwiseAND(_NUMBERS_PER_PAGE - 1).cast("int")
    return call_function("shiftleft", lit(word).cast("long"), bit_offset)
