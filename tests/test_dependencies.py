"""Test discovery of minimal functional dependencies against a brute-force search over column sets."""

import random
from collections import Counter
from itertools import combinations
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from matchlake.model import LIKES, MESSAGES, RATINGS, USERS
from matchlake.quality import dependencies
from matchlake.quality.dependencies import discover_dependencies
from matchlake.sql_files import read_sql
from tests.support import make_df, rows, run_sql, collect_job_metrics


def brute_force(records, columns, dependents, repeat_percent=1, error_percent=5):
    results = []
    for determinants in (
        subset
        for size in range(1, len(columns))
        for subset in combinations(columns, size)
    ):
        keyed_rows = [
            (itemgetter(*determinants)(row), row)
            for row in records
            if all(row[name] is not None for name in determinants)
        ]
        for dependent in (
            {*dependents}
            - {*determinants}
            - {rhs for lhs, rhs, *_ in results if {*lhs} < {*determinants}}
        ):
            counts = Counter(
                (key, row[dependent])
                for key, row in keyed_rows
                if row[dependent] is not None
            )
            mode_counts = {
                key: count
                for (key, _), count in sorted(counts.items(), key=itemgetter(1))
            }
            repeats = counts.total() - len(mode_counts)
            errors = counts.total() - sum(mode_counts.values())
            if (
                repeats
                and 100 * repeats >= repeat_percent * len(records)
                and 100 * errors <= error_percent * repeats
            ):
                results.append(
                    (determinants, dependent, counts.total(), len(mode_counts), errors)
                )
    return sorted(results)


@pytest.mark.parametrize(("repeat_percent", "error_percent"), [(1, 5), (20, 0)])
def test_discovers_known_dependencies_despite_noise_and_nulls(
    spark, repeat_percent, error_percent
):
    rng, records = random.Random(1), []
    for i in range(1500):
        street = rng.randrange(9)
        town = rng.choice([0, 0, 0, 1, 2, 3])
        floor = rng.randrange(4)
        code = "long " * 20 + str((street * 5 + town) % 11 if i % 50 else i)
        row = {
            "street": street,
            "town": town,
            "code": code,
            "floor": floor,
            "rent": (street + town + floor) % 3,
        }
        row["count"] = i // 2 if i < 10 else i
        records.append(
            {
                name: value if rng.random() > 0.03 else None
                for name, value in row.items()
            }
        )
    df = make_df(
        spark,
        "street int, town int, code string, floor int, rent int, count int",
        records,
    )

    actual = discover_dependencies(
        df, df.columns, repeat_percent / 100, error_percent / 100
    )
    assert actual == brute_force(
        records, df.columns, df.columns, repeat_percent, error_percent
    )
    pairs = {(dependency.determinants, dependency.dependent) for dependency in actual}
    assert (("street", "town", "floor"), "rent") in pairs
    assert ((("street", "town"), "code") in pairs) is bool(error_percent)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_reference_sql_matches_brute_force(folders, folder):
    expected = []
    for table in (USERS, RATINGS, LIKES, MESSAGES):
        columns = [name for name in table.columns if name not in ("id", "email")]
        records = pq.read_table(f"{folders[folder]}/{table.name}.parquet").to_pylist()
        results = brute_force(records, columns, {*columns} - {*table.primary_key})
        expected += [
            (table.name, ",".join(determinants), *rest)
            for determinants, *rest in results
        ]
    assert rows(run_sql(read_sql("discover_dependencies"), folders[folder])) == sorted(
        expected
    )


def test_rows_are_shuffled_once_per_column_not_per_candidate(spark):
    df = spark.range(20_000).selectExpr(
        *(f"pmod(xxhash64(id div 2, {i}), 300) AS v{i}" for i in range(5))
    )
    assert (
        collect_job_metrics(
            spark, lambda: discover_dependencies(df, df.columns)
        ).shuffled_rows
        < 6 * 20_000
    )


def test_hot_keys_exceeding_block_size_are_counted_exactly_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(dependencies, "BLOCK_ROWS", 150)
    monkeypatch.setattr(dependencies, "CANDIDATES_PER_PASS", 1)
    addresses = spark.range(600).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS town", "if(id < 300, 0, id % 7) AS street"
    )
    df = addresses.selectExpr("*", "nullif(town + street, 9) AS code")
    actual = discover_dependencies(df, df.columns)
    assert actual == brute_force(df.toArrow().to_pylist(), df.columns, df.columns)
    assert (("town", "street"), "code") in [dependency[:2] for dependency in actual]


def test_signed_zeros_and_equal_arrays_are_grouped_by_value(spark):
    df = make_df(
        spark,
        "size double, tags array<string>",
        [(0.0, ["a, b"]), (-0.0, ["a, b"]), (1.0, ["a", "b"])],
    )
    assert discover_dependencies(df, df.columns) == [
        (("size",), "tags", 3, 2, 0),
        (("tags",), "size", 3, 2, 0),
    ]
