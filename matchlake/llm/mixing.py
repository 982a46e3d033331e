"""Weighted source mixing, with token budgets allocated top-down over a tree of domains, languages and sources.

Implemented entirely with DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    create_map,
    expr,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    split,
    sqrt,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from matchlake.llm.corpus import checkpoint_step, deduplicate_by_key
from matchlake.operators.frames import union_all
from matchlake.operators.joins import broadcast_if_small, lookup_join

LEVELS = ("domain", "lang", "source")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Mixture:
    """Configuration of a training data mix.

    ``domains`` maps sources to domains; unmapped sources belong to ``default_domain``. A node's weight is relative to
    its siblings. Unlisted names and nulls default to 1, and a weight of 0 excludes the node. ``tokens`` is the total
    token budget and defaults to the corpus size. No document is used more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if not all(
            0 <= value < math.inf
            for value in (*weights, self.tokens or 0, self.max_epochs)
        ):
            raise ValueError(
                "weights, tokens and epochs must be finite and not negative"
            )

    @property
    def weights(self) -> dict[str, Mapping[str, float]]:
        """The configured weights, keyed by level."""
        return dict(
            zip(LEVELS, (self.domain_weights, self.lang_weights, self.source_weights))
        )


def mix_sources(
    documents: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Sample documents according to ``mixture``, returning one row per occurrence in the mix.

    The columns are doc_id, domain, lang, source, ``epoch`` (zero-based), ``draw`` (the sort key within the epoch,
    from 0 to 1), ``n_tokens`` and ``tokens_taken``. Each leaf samples its documents epoch by epoch until its budget is
    exhausted. Each epoch has its own seeded order, with ties broken by smaller id. ``tokens_taken`` is less than
    ``n_tokens`` only for a leaf's last document, and sums exactly to the budget.

    ``token_count`` gives a document's size and defaults to its word count. Documents with no tokens, such as null and
    empty texts, are never sampled. A null language or source is treated as a regular node. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    n_tokens = (
        regexp_count("text", lit(f"[^{_WHITESPACE_CHARS}]+"))
        if token_count is None
        else token_count
    )
    doc_sizes = deduplicate_by_key(documents).select(
        "doc_id",
        _map_with_default("source", mixture.domains, mixture.default_domain).alias(
            "domain"
        ),
        col("lang").cast("string"),
        col("source").cast("string"),
        n_tokens.cast("long").alias("n_tokens"),
    )
    non_empty = checkpoint_step(doc_sizes).filter("n_tokens > 0")
    leaves = non_empty.groupBy(*LEVELS).agg(
        F.sum("n_tokens").alias("available"), count("*").alias("documents")
    )
    budgets = checkpoint_step(allocate_leaf_budgets(checkpoint_step(leaves), mixture))
    with_budgets = lookup_join(
        non_empty, broadcast_if_small(budgets), LEVELS, "inner", match_nulls=True
    )

    epochs = expr("explode(sequence(0, budget DIV available - 1))")
    full_epochs = (
        with_budgets.filter("budget >= available")
        .withColumn("epoch", epochs)
        .withColumn("draw", _uniform_hash(mixture.seed))
    )
    partial_epoch = with_budgets.filter("budget % available > 0").withColumn(
        "epoch", expr("budget DIV available")
    )
    samples = [
        full_epochs.withColumn("tokens_taken", col("n_tokens")),
        _select_partial_epoch(
            partial_epoch.withColumn("draw", _uniform_hash(mixture.seed))
        ),
    ]
    columns = [
        "doc_id",
        *LEVELS,
        col("epoch").cast("int"),
        "draw",
        "n_tokens",
        "tokens_taken",
    ]
    return union_all(df.select(*columns) for df in samples)


def build_mixed_documents(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Join the output of ``mix_sources`` to the other document columns. Mix columns replace any of the same name.

    A leaf's last text is truncated to ``tokens_taken`` words, so the word counts sum exactly to the budget.
    """
    samples = mix_sources(documents, mixture).drop("lang", "source")
    words = split("text", rf"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])")
    truncated = array_join(F.slice(words, 1, col("tokens_taken").cast("int")), "")
    text = when(col("tokens_taken") < col("n_tokens"), truncated).otherwise(col("text"))
    return (
        deduplicate_by_key(documents)
        .drop(*samples.columns[1:])
        .join(samples, "doc_id")
        .withColumn("text", text)
    )


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column to (domain, lang, source, available) rows, dropping those excluded by a zero weight.

    A node's budget is capped at the capacity of its leaves. Any excess is redistributed to its siblings in proportion
    to their weights, and to other branches only when all siblings are also at capacity.
    """
    weights = {
        level: _map_with_default(level, mapping, 1.0).cast("double")
        for level, mapping in mixture.weights.items()
    }
    eligible = leaves.filter(least(*weights.values()) > 0)
    total_budget = (
        F.sum("available")
        if mixture.tokens is None
        else F.max(lit(mixture.tokens).cast("long"))
    )
    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = eligible.groupBy(*parent_keys, level).agg(
            (F.sum("available") * mixture.max_epochs).alias("capacity")
        )
        if parent_keys:
            nodes = lookup_join(nodes, budgets, parent_keys, match_nulls=True)
        else:
            nodes = nodes.withColumn("budget", leaves.agg(total_budget).scalar())
        budgets = _allocate_child_budgets(
            nodes.withColumn("weight", weights[level]), parent_keys, level
        )
    return lookup_join(leaves, budgets, LEVELS, "inner", match_nulls=True)


def _allocate_child_budgets(
    nodes: DataFrame, parent_keys: tuple[str, ...], level: str
) -> DataFrame:
    """Split each parent's ``budget`` into integer shares by water-filling, lowest capacity-to-weight ratio first."""
    siblings = Window.partitionBy(*parent_keys).orderBy(
        col("capacity") / col("weight"), level
    )
    preceding = siblings.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = siblings.rowsBetween(Window.unboundedPreceding, 0)
    unbounded = siblings.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = col("weight")
    capacity = col("capacity")
    is_full = col("full")

    remaining_budget = col("budget") - zeroifnull(F.sum(capacity).over(preceding))
    remaining_weight = (
        F.sum(weight).over(unbounded) - F.sum(weight).over(cumulative) + weight
    )
    nodes = nodes.withColumn(
        "full", capacity * remaining_weight <= remaining_budget * weight
    )

    unallocated = col("budget") - zeroifnull(
        F.sum(when(is_full, capacity)).over(unbounded)
    )
    uncapped_weight = F.sum(when(~is_full, weight))
    nodes = nodes.withColumn(
        "reached",
        floor(
            unallocated
            * (uncapped_weight.over(cumulative) / uncapped_weight.over(unbounded))
            + 0.5
        ),
    )
    share = col("reached") - zeroifnull(lag("reached").over(siblings))
    return nodes.select(
        *parent_keys,
        level,
        when(is_full, capacity).otherwise(least(share, capacity)).alias("budget"),
    )


def _select_partial_epoch(df: DataFrame) -> DataFrame:
    """Select the documents in each leaf's final, partial epoch that start within its budget.

    A leaf's n documents are range-bucketed by sort key into about sqrt(n) buckets. The token totals determine which
    buckets fit entirely, so only the bucket where the budget runs out is sorted, regardless of the leaf's size.
    """
    df = df.withColumn("stretch", floor(col("draw") * sqrt("documents")))
    bucket_keys = [*LEVELS, "stretch"]
    totals = df.groupBy(*bucket_keys, expr("budget % available AS rest")).agg(
        F.sum("n_tokens").alias("total")
    )
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*LEVELS).orderBy("stretch")
    ) - col("total")
    selected_buckets = checkpoint_step(
        totals.select(
            *bucket_keys, "total", (col("rest") - bucket_offset).alias("rest")
        ).filter("rest > 0")
    )
    df = lookup_join(
        df, broadcast_if_small(selected_buckets), bucket_keys, "inner", match_nulls=True
    )

    doc_offset = F.sum("n_tokens").over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id")
    ) - col("n_tokens")
    partial_bucket_docs = df.filter("total > rest").withColumn(
        "tokens_taken", least("n_tokens", col("rest") - doc_offset)
    )
    full_bucket_docs = df.filter("total <= rest").withColumn(
        "tokens_taken", col("n_tokens")
    )
    return full_bucket_docs.unionByName(partial_bucket_docs.filter("tokens_taken > 0"))


def _uniform_hash(seed: int) -> Column:
    hashed = xxhash64(
        *(value.cast("long") for value in (lit(seed), col("epoch"), col("doc_id")))
    )
    return shiftrightunsigned(hashed, 11) / 2**53


def _map_with_default(
    column: str, mapping: Mapping[str, object], default: object
) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(
        try_element_at(lookup_map, col(column).cast("string")), lit(default)
    )
