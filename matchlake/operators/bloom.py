"""A Bloom filter made of built-in functions, for semi-joins with more keys than can be broadcast themselves.

All bits of a key lie in one word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007). Building the filter is thus one aggregation, and a test is one array lookup inside the scan's generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from matchlake.storage.scratch import materialize

# At this size about one in 200 other keys passes, and at the least useful one about two in three.
BITS_PER_KEY, MIN_BITS_PER_KEY = 16, 2
MAX_FILTER_BYTES = 128 * 1024 * 1024

_BITS_PER_KEY = 5
_WORDS_PER_PAGE = 1024


@dataclass(frozen=True)
class BloomFilter:
    """The name and type of each key column, and the filter's words as rows of (_page, _words)."""

    columns: dict[str, str]
    pages: DataFrame
    page_count: int

    @classmethod
    def of(
        cls, keys: DataFrame, count: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter | None:
        """The filter for ``count`` rows of keys, within ``max_bytes``; None if it would then pass nearly everything."""
        if count * MIN_BITS_PER_KEY > 8 * max_bytes:
            return None
        page_count = max(
            math.ceil(min(count * BITS_PER_KEY / 8, max_bytes) / (8 * _WORDS_PER_PAGE)),
            1,
        )
        word, bits = _place(_hash(dict(keys.dtypes)), page_count)
        blank = keys.sparkSession.range(page_count * _WORDS_PER_PAGE).selectExpr(
            "int(id) AS word", "0L AS bits"
        )
        words = (
            blank.union(keys.select(word, bits))
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
        )
        pages = words.groupBy(floor(col("word") / _WORDS_PER_PAGE).alias("_page"))
        listed = pages.agg(
            expr("sort_array(collect_list((word, bits))).bits AS _words")
        )
        return cls(dict(keys.dtypes), materialize(listed), page_count)

    def passing(self, rows: DataFrame) -> DataFrame:
        """All rows that have one of the keys, and a few others. Nothing is shuffled."""
        hashed = rows.withColumn("_hash", _hash(self.columns))
        word, bits = _place(col("_hash"), self.page_count)
        on_page = floor(word / _WORDS_PER_PAGE) == col("_page")
        all_set = get("_words", word % _WORDS_PER_PAGE).bitwiseAND(bits) == bits
        return hashed.join(broadcast(self.pages), on_page & all_set).drop(
            "_hash", "_page", "_words"
        )


def _hash(columns: dict[str, str]) -> Column:
    return xxhash64(
        *(col(name).try_cast(data_type) for name, data_type in columns.items())
    )


def _place(hashed: Column, page_count: int) -> tuple[Column, Column]:
    """The number of a key's word, from the upper half of its hash, and its bits in that word, from the lower half."""
    word = (shiftrightunsigned(hashed, 32) % (page_count * _WORDS_PER_PAGE)).cast("int")
    places = (
        shiftright(hashed, 6 * number).bitwiseAND(63).cast("int")
        for number in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), place) for place in places)
    return word, reduce(lambda one, other: one.bitwiseOR(other), bits)
