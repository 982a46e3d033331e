"""Line-level deduplication: remove boilerplate lines that appear on many different sites.

Lines are counted by distinct sites rather than by occurrences, so repetition within a single site is preserved.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    split,
    struct,
    when,
    xxhash64,
)

from matchlake.llm.corpus import checkpoint_step, deduplicate_by_key
from matchlake.operators.frames import evaluate_once
from matchlake.operators.joins import broadcast_if_small, lookup_join

MIN_SITES = 5
SKETCH_BITS = 10

_STANDARD_ERRORS = 6
_TRIM_CHARS = " \t\v\f\r"


class Spread(NamedTuple):
    """A line is boilerplate if it occurs with at least ``min_sites`` distinct values of the column ``site``."""

    site: str = "source"
    min_sites: int = MIN_SITES
    sketch_bits: int = SKETCH_BITS


def remove_boilerplate(documents: DataFrame, threshold: Spread = Spread()) -> DataFrame:
    """Remove every occurrence of each boilerplate line and return (doc_id, text, n_lines, n_removed).

    Texts are split on line feeds, and lines are compared by a 64-bit hash after trimming ASCII whitespace. Blank
    lines are always kept. Null sites do not count towards the threshold, but their documents are still cleaned. A null
    text stays null and has no lines. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _cleaned(documents, threshold).drop("row")


def strip_boilerplate(documents: DataFrame, threshold: Spread = Spread()) -> DataFrame:
    """Remove boilerplate from ``text``, updating ``n_chars`` if present and preserving all other columns.

    A document made up entirely of boilerplate is left unchanged if another has the same text, by 64-bit hash. It is
    then a duplicate document rather than a page template, and deduplication can keep one copy of it.
    """
    cleaned = _cleaned(documents, threshold).withColumn(
        "text_hash", xxhash64("row.text")
    )
    boilerplate_only = cleaned.filter(r"n_removed > 0 AND text NOT RLIKE r'\S'")
    duplicates = checkpoint_step(
        boilerplate_only.groupBy("text_hash")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    should_update = expr("n_removed > 0 AND copies IS NULL")
    row = col("row").withField(
        "text", when(should_update, col("text")).otherwise(col("row.text"))
    )
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(should_update, length).otherwise(col("row.n_chars"))
        )
    return (
        lookup_join(cleaned, broadcast_if_small(duplicates), "text_hash")
        .select(row.alias("row"))
        .select("row.*")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Given (line_hash, site) rows, return (line_hash, sites, exact) for hashes seen on at least ``min_sites`` sites.

    HyperLogLog sketches are merged per hash, so even a line on every page costs only one sketch per task. Estimates
    within six standard errors of the threshold are replaced by exact counts.
    """
    margin = math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = checkpoint_step(
        approx_counts.filter(col("sites") >= min_sites - margin)
    )

    above_margin = col("sites") > min_sites + margin
    borderline = lookup_join(
        lines,
        broadcast_if_small(candidates.filter(~above_margin)),
        "line_hash",
        "left_semi",
    )
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("sites"), lit(True).alias("exact")
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites)
    return (
        candidates.filter(above_margin)
        .withColumn("exact", lit(False))
        .unionByName(confirmed)
    )


def _cleaned(documents: DataFrame, threshold: Spread) -> DataFrame:
    """Remove boilerplate, keeping the original columns in ``row``. Line-level shuffles carry hashes, not line text."""
    rows = deduplicate_by_key(documents).select(
        "doc_id",
        col(threshold.site).cast("string").alias("site"),
        struct("*").alias("row"),
    )
    split_lines = split("row.text", "\n")
    trimmed_line = btrim("line", lit(_TRIM_CHARS))
    lines = checkpoint_step(
        rows.select(
            "doc_id", "site", posexplode_outer(split_lines).alias("place", "line")
        )
        .filter(trimmed_line != "")
        .select("doc_id", "site", "place", xxhash64(trimmed_line).alias("line_hash"))
    )
    boilerplate = checkpoint_step(
        find_boilerplate_lines(
            lines, threshold.min_sites, threshold.sketch_bits
        ).select("line_hash")
    )
    matched_lines = lookup_join(
        lines, broadcast_if_small(boilerplate), "line_hash", "left_semi"
    )
    removed_positions = matched_lines.groupBy("doc_id").agg(
        collect_list("place").alias("places")
    )

    kept_lines_sql = "transform(array_except(sequence(0, array_size(lines) - 1), places), place -> lines[place])"
    return evaluate_once(
        rows.join(removed_positions, "doc_id", "left"), "lines", split_lines
    ).selectExpr(
        "doc_id",
        f"if(places IS NULL, row.text, array_join({kept_lines_sql}, '\\n')) AS text",
        "bigint(zeroifnull(array_size(lines))) AS n_lines",
        "bigint(zeroifnull(array_size(places))) AS n_removed",
        "row",
    )
