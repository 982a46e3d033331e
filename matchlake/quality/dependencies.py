"""Finding the minimal sets of columns that nearly determine another one, which third normal form forbids.

The search climbs the lattice of column sets level by level, as in Huhtala et al., "TANE: An Efficient Algorithm for
Discovering Functional and Approximate Dependencies" (1999). Rows that agree on a set of columns agree on each of them.
So once the rows are dealt into blocks by one column, the *anchor*, any number of sets with that column can be counted
block by block. A row is thus shuffled once per anchor and not once per candidate, and nothing is stored. Only the rows
of a value too frequent for one block are counted by aggregations. Sets of columns are written as bit masks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    to_json,
    when,
    xxhash64,
)

from matchlake.operators.frames import literal_frame, union_all

MIN_REPEAT_SHARE = 0.01
MAX_ERROR_SHARE = 0.05
MAX_COLUMNS = 62
BLOCK_ROWS = 200_000
# Further levels are measured ahead in the same pass while they fit, since counting is cheaper than dealing again.
CANDIDATES_PER_PASS = 2000

# Text of this length or more is compared by its SHA-256 digest, which has this length.
_DIGEST_LENGTH = 64
_SAMPLED_PER_BLOCK = 2000
_CANDIDATE_SCHEMA = "determinants long, dependent long"
_EXACT_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    **dict.fromkeys(
        ("timestampFormat", "timestampNTZFormat"), "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ),
}


class Dependency(NamedTuple):
    """Of the ``rows_compared``, in ``value_groups`` groups, ``rows_to_remove`` lack their group's usual value."""

    determinants: tuple[str, ...]
    dependent: str
    rows_compared: int
    value_groups: int
    rows_to_remove: int


class _Candidate(NamedTuple):
    determinants: int
    dependent: int


def discover_dependencies(
    rows: DataFrame,
    dependents: Sequence[str],
    min_repeat_share: float = MIN_REPEAT_SHARE,
    max_error_share: float = MAX_ERROR_SHARE,
) -> list[Dependency]:
    """Every set of columns that determines one of ``dependents`` while no smaller part of it does.

    A candidate is judged on the rows where all its columns are filled. Its *repeats* are those rows less their groups.
    It holds if these make up ``min_repeat_share`` of the table, so that a nearly unique set proves nothing, and at most
    ``max_error_share`` as many rows deviate from the most frequent value of their group.
    """
    names = rows.columns
    if len(names) > MAX_COLUMNS:
        raise ValueError(f"at most {MAX_COLUMNS} columns can be searched together")
    table = _with_positional_names(rows)
    row_count = rows.count()
    needed = max(math.ceil(Fraction(str(min_repeat_share)) * row_count), 1)
    bits = [1 << place for place in range(len(names))]
    candidates = [
        _Candidate(one, 1 << names.index(name)) for one in bits for name in dependents
    ]
    candidates = [
        candidate
        for candidate in candidates
        if candidate.determinants != candidate.dependent
    ]

    holding = {}
    figures = {}
    anchors = _rank_anchor_columns(table, row_count, len(names)) if candidates else {}
    while candidates:
        if candidates[0] not in figures:
            figures = _evaluate_candidates(
                table, row_count, anchors, _add_lookahead_candidates(candidates, bits)
            )
        open_ones = []
        for candidate in candidates:
            repeats, errors = figures[candidate]
            # Adding a column never adds a repeat, so a candidate with too few has no successor either.
            if repeats >= needed and errors <= Fraction(str(max_error_share)) * repeats:
                holding[candidate] = repeats, errors
            elif repeats >= needed:
                open_ones.append(candidate)
        candidates = _generate_next_candidates(open_ones, bits)

    filled = [count_if(_all_non_null(lit(sum(candidate)))) for candidate in holding]
    compared = table.agg(*filled).first() if holding else ()
    found = []
    for ((determinants, dependent), (repeats, errors)), count in zip(
        holding.items(), compared, strict=True
    ):
        chosen = tuple(
            name for name, bit in zip(names, bits, strict=True) if determinants & bit
        )
        found.append(
            Dependency(
                chosen, names[bits.index(dependent)], count, count - repeats, errors
            )
        )
    return sorted(found)


def _with_positional_names(rows: DataFrame) -> DataFrame:
    """The rows with their columns called c0, c1 and so on, and with the mask of those that are ``filled``."""
    rows = rows.toDF(*(f"c{place}" for place in range(len(rows.columns))))
    filled = " + ".join(
        f"if({name} IS NULL, 0L, {1 << place}L)"
        for place, name in enumerate(rows.columns)
    )
    for name, data_type in rows.dtypes:
        if data_type in ("float", "double"):
            # Adding zero makes one value of 0.0 and -0.0.
            rows = rows.withColumn(name, (col(name) + 0).cast("string"))
        elif data_type.startswith(("array", "struct")):
            rows = rows.withColumn(name, to_json(name, _EXACT_TIMESTAMP_OPTIONS))
    texts = [name for name, data_type in rows.dtypes if data_type == "string"]
    short = {
        name: expr(
            f"if(octet_length({name}) < {_DIGEST_LENGTH}, {name}, sha2({name}, 256))"
        )
        for name in texts
    }
    return rows.withColumns({"filled": expr(filled), **short})


def _rank_anchor_columns(
    table: DataFrame, row_count: int, width: int
) -> dict[int, list[int]]:
    """The place of each column, the most evenly spread first, with the hashes of its values that overfill a block.

    A sample tells them. It only chooses the route of the rows, never the result.
    """
    share = min(_SAMPLED_PER_BLOCK / min(BLOCK_ROWS, row_count or 1), 1.0)
    hashes = array(
        *(when(isnotnull(f"c{at}"), xxhash64(f"c{at}")) for at in range(width))
    )
    cells = (
        table.sample(share, seed=0)
        .select(posexplode(hashes).alias("place", "hash"))
        .dropna()
    )
    count = col("count").cast("double")
    frequent = collect_list(when(count > share * BLOCK_ROWS, col("hash")))
    columns = (
        cells.groupBy("place", "hash")
        .count()
        .groupBy("place")
        .agg(F.sum(count * count), frequent)
        .collect()
    )
    pairs, crowded = ({row[0]: row[figure] for row in columns} for figure in (1, 2))
    ranked = sorted(
        range(width), key=lambda at: (bool(crowded.get(at)), pairs.get(at, 0))
    )
    return {at: crowded.get(at, []) for at in ranked}


def _add_lookahead_candidates(
    level: list[_Candidate], bits: list[int]
) -> list[_Candidate]:
    """A level's candidates, and all that may follow them on as many levels as one pass takes."""
    chosen = [*level]
    while (level := _generate_next_candidates(level, bits)) and len(chosen) + len(
        level
    ) <= CANDIDATES_PER_PASS:
        chosen += level
    return chosen


def _evaluate_candidates(
    table: DataFrame,
    row_count: int,
    anchors: dict[int, list[int]],
    candidates: list[_Candidate],
) -> dict[_Candidate, tuple[int, int]]:
    """Each candidate's repeats and rows to remove, from the values themselves and not their hashes."""
    anchored = defaultdict(list)
    dealt = []
    parts = []
    blocks = row_count // BLOCK_ROWS + 1
    for candidate in candidates:
        anchored[next(at for at in anchors if candidate.determinants >> at & 1)].append(
            candidate
        )
    for at, own in anchored.items():
        rows = table.filter(isnotnull(f"c{at}"))
        hashed = xxhash64(f"c{at}")
        if anchors[at]:
            parts.append(
                _count_by_aggregation(
                    rows.filter(hashed.isin(anchors[at])), own, len(anchors)
                )
            )
            rows = rows.filter(~hashed.isin(anchors[at]))
        used = sorted(
            {
                f"c{place}"
                for candidate in own
                for place in _set_bit_positions(sum(candidate))
            }
        )
        dealt.append(
            rows.select((pmod(hashed, lit(blocks)) + at * blocks).alias("block"), *used)
        )

    def count(block: pa.Table) -> pa.Table:
        return _count_block(block, pairs[block["block"][0].as_py() // blocks])

    pairs = {at: sorted(map(tuple, own)) for at, own in anchored.items()}
    groups = (
        union_all(dealt, fill_missing=True)
        .repartition(blocks * len(dealt), "block")
        .groupBy("block")
    )
    parts.append(
        groups.applyInArrow(count, f"{_CANDIDATE_SCHEMA}, repeats long, errors long")
    )
    totals = (
        union_all(parts).groupBy(*_Candidate._fields).sum("repeats", "errors").collect()
    )
    return dict.fromkeys(candidates, (0, 0)) | {
        _Candidate(*row[:2]): tuple(row[2:]) for row in totals
    }


def _count_by_aggregation(
    rows: DataFrame, candidates: list[_Candidate], width: int
) -> DataFrame:
    """The repeats and errors of each candidate's groups, however large these are."""
    listed = [candidate._asdict() for candidate in candidates]
    paired = rows.crossJoin(
        broadcast(literal_frame(rows.sparkSession, listed, _CANDIDATE_SCHEMA))
    )
    both = col("determinants") + col("dependent")
    values = (
        paired.filter(_all_non_null(both))
        .groupBy(*_Candidate._fields, *_mask_columns(both, width))
        .count()
    )
    groups = values.groupBy(
        *_Candidate._fields, *_mask_columns(col("determinants"), width)
    ).agg(
        (F.sum("count") - 1).alias("repeats"),
        (F.sum("count") - F.max("count")).alias("errors"),
    )
    return groups.select(*_Candidate._fields, "repeats", "errors")


def _count_block(block: pa.Table, pairs: list[tuple[int, int]]) -> pa.Table:
    """The repeats and errors, in one block, of candidates that all have its anchor among their determinants."""
    used = {at for pair in pairs for at in _set_bit_positions(sum(pair))}
    codes = {at: _codes(block[f"c{at}"].combine_chunks()) for at in used}
    size = block.num_rows
    counted = []
    grouped_by = None
    for determinants, dependent in pairs:
        if determinants != grouped_by:
            grouped_by, (members, groups) = determinants, _find_duplicate_groups(
                codes[at] for at in _set_bit_positions(determinants)
            )
        values = codes[dependent.bit_length() - 1][members]
        cells, counts = np.unique(
            (groups * size + values)[values >= 0], return_counts=True
        )
        starts = np.flatnonzero(np.diff(cells // size, prepend=-1))
        compared = counts.sum()
        usual = np.maximum.reduceat(counts, starts).sum()
        counted.append(
            (determinants, dependent, compared - len(starts), compared - usual)
        )
    return pa.table(
        [*np.array(counted, np.int64).T],
        ["determinants", "dependent", "repeats", "errors"],
    )


def _codes(values: pa.Array) -> np.ndarray:
    """A number from 0 for each distinct value, and -1 for null."""
    return values.dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)


def _find_duplicate_groups(
    columns: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """The rows that share all these coded values with another, and their groups. A lone row is no evidence."""
    first, *others = columns
    members = np.arange(len(first))
    groups = np.zeros_like(first)
    for column in (first, *others):
        values = column[members]
        members = members[values >= 0]
        groups = _codes(pa.array((groups * len(column) + values)[values >= 0]))
        shared = np.bincount(groups)[groups] > 1
        members, groups = members[shared], groups[shared]
    return members, groups


def _generate_next_candidates(
    open_ones: list[_Candidate], bits: list[int]
) -> list[_Candidate]:
    """The candidates with one more column all of whose predecessors are open."""
    reached = Counter(
        _Candidate(determinants | bit, dependent)
        for determinants, dependent in open_ones
        for bit in bits
        if not bit & (determinants | dependent)
    )
    return [
        candidate
        for candidate, ways in reached.items()
        if ways == candidate.determinants.bit_count()
    ]


def _set_bit_positions(mask: int) -> list[int]:
    return [place for place in range(mask.bit_length()) if mask >> place & 1]


def _all_non_null(mask: Column) -> Column:
    return col("filled").bitwiseAND(mask) == mask


def _mask_columns(mask: Column, width: int) -> list[Column]:
    """All columns, with null in those outside the mask."""
    return [
        when(mask.bitwiseAND(1 << at) != 0, col(f"c{at}")).alias(f"c{at}")
        for at in range(width)
    ]
