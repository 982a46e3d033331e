"""Test token budget allocation and document sampling against hand-computed and reference results."""

import random
from collections import ChainMap, Counter
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col

from matchlake.llm.mixing import (
    Mixture,
    allocate_leaf_budgets,
    mix_sources,
    build_mixed_documents,
)
from tests.support import final_plan, make_df, rows

LEAVES = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 10),
    ("web", "de", "c", 1000),
    ("books", "en", "d", 30),
    ("books", None, None, 200),
]


@pytest.mark.parametrize(
    "mixture, expected",
    [
        pytest.param(
            Mixture(tokens=400, max_epochs=1),
            [90, 10, 100, 30, 170],
            id="siblings make up a shortage",
        ),
        pytest.param(
            Mixture(tokens=1000, max_epochs=1),
            [375, 10, 385, 30, 200],
            id="then other branches do",
        ),
        pytest.param(
            Mixture(tokens=9999),
            [2000, 20, 2000, 60, 400],
            id="the whole corpus is too small",
        ),
        pytest.param(
            Mixture(tokens=7),
            [0, 1, 2, 2, 2],
            id="an odd token goes to the scarcer sibling",
        ),
        pytest.param(
            Mixture(
                tokens=400,
                domain_weights={"web": 3},
                lang_weights={"de": 0.5},
                source_weights={"b": 0},
            ),
            [200, None, 100, 50, 50],
            id="weights multiply down the tree",
        ),
    ],
)
def test_allocates_expected_leaf_budgets(spark, mixture, expected):
    leaves = make_df(
        spark, "domain string, lang string, source string, available long", LEAVES
    )
    budgets = dict(rows(allocate_leaf_budgets(leaves, mixture), "source", "budget"))
    assert [budgets.get(source) for _, _, source, _ in LEAVES] == expected


def allocate(leaves, budget, mixture, depth=0):
    """Compute exact budgets recursively, capping each node at its capacity and redistributing the excess to its siblings."""
    if depth == 3:
        return {leaves[0][:3]: budget}
    nodes = {
        name: [leaf for leaf in leaves if leaf[depth] == name]
        for name in {leaf[depth] for leaf in leaves}
    }
    weights = {name: [*mixture.weights.values()][depth].get(name, 1) for name in nodes}
    allocations = {
        name: mixture.max_epochs * sum(leaf[3] for leaf in subtree)
        for name, subtree in nodes.items()
    }
    while capped := [
        name
        for name in weights
        if allocations[name] <= budget * weights[name] / sum(weights.values())
    ]:
        budget -= sum(allocations[name] for name in capped)
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
    allocations |= {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }
    return dict(
        ChainMap(
            *(
                allocate(subtree, allocations[name], mixture, depth + 1)
                for name, subtree in nodes.items()
            )
        )
    )


def test_budgets_match_recursive_reference_on_random_tree(spark):
    rng = random.Random(1)
    leaves = [
        (*path, int(10 ** rng.uniform(2, 6)))
        for path in product("abc", "defg", "hijk")
        if rng.random() < 0.7
    ]
    mixture = Mixture(
        domain_weights={"a": 5},
        lang_weights={"d": 9, "e": 0.1},
        source_weights={"h": 3},
    )
    total_tokens = sum(leaf[3] for leaf in leaves)
    result = allocate_leaf_budgets(
        make_df(
            spark, "domain string, lang string, source string, available long", leaves
        ),
        mixture,
    )
    budgets = {
        tuple(path): budget
        for *path, budget in rows(result, "domain", "lang", "source", "budget")
    }
    assert (
        budgets == pytest.approx(allocate(leaves, total_tokens, mixture), abs=3)
        and sum(budgets.values()) == total_tokens
    )


def test_deduplication_by_doc_id_ignores_extra_columns(spark):
    duplicates = [("z", 1, "a  b\nc", "de", "x"), ("a", 1, "a  b\nc", "en", "x")]
    documents = make_df(
        spark,
        "extra string, doc_id long, text string, lang string, source string",
        duplicates,
    )
    assert rows(
        build_mixed_documents(documents, Mixture(tokens=2)), "lang", "text"
    ) == [("en", "a  b")]


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark):
    rng = random.Random(0)
    input_rows = [
        (n, "en", rng.choice(["hot"] * 8 + ["rare", None]), rng.randrange(50))
        for n in range(900)
    ]
    documents = make_df(
        spark, "doc_id long, lang string, source string, size long", input_rows
    )
    mixture = Mixture(domains={"rare": "books"}, tokens=11_000, max_epochs=3)
    columns = ("source", "epoch", "draw", "doc_id", "tokens_taken")
    all_samples = rows(
        mix_sources(documents, replace(mixture, tokens=10**9), col("size")), *columns
    )
    assert Counter(sample[3] for sample in all_samples) == {
        doc_id: 3 for doc_id, _, _, size in input_rows if size
    }
    assert len({sample[2] for sample in all_samples}) == len(all_samples)

    remaining_budget = {"rare": 5500, "hot": 2750, None: 2750}
    expected = []
    for source, *sample, size in all_samples:
        if remaining_budget[source] > 0:
            expected.append((source, *sample, min(size, remaining_budget[source])))
            remaining_budget[source] -= size
    mixed = mix_sources(documents.repartition(5), mixture, col("size"))
    assert rows(mixed, *columns) == expected
    assert not any(
        node in final_plan(mixed) for node in ("Python", "Arrow", "Cartesian")
    )
    assert (
        rows(mix_sources(documents, replace(mixture, seed=1), col("size")), *columns)
        != expected
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Mixture(lang_weights={"en": -1})
