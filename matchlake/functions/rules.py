"""Column expressions for detecting and reporting row-level rule violations."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, concat_ws, expr, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. A null condition counts as false."""
    names = array(*(when(condition, name) for name, condition in conditions.items()))
    return array_compact(names.cast("array<string>"))


def exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Return true if any of the named text columns exceeds its maximum length in code points."""
    return expr(
        " OR ".join(
            f"char_length({column}) > {limit}" for column, limit in max_lengths.items()
        )
    )


def row_key(columns: Iterable[Column | str]) -> Column:
    """Build the row identifier used in reports: the primary key values, separated by colons."""
    return concat_ws(":", *columns)
