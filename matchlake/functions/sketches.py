"""Fixed-size, mergeable sketches for estimating cardinality without shuffling the raw values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2^14 registers give a standard error below 1%.
HYPERLOGLOG_PRECISION = 14


def distinct_sketch(values: Column | str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(values, HYPERLOGLOG_PRECISION)


def estimate_union_cardinality(sketches: Column | str) -> Column:
    """Aggregate the sketches into an estimated distinct count of their union, or 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))
