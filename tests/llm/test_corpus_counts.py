"""Test tree aggregation against a plain Counter and check its fan-in and partition size bounds."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm.corpus_counts import (
    FAN_IN,
    resolve_count_requests,
    compress_counts,
    decompressed,
    plan_aggregation_levels,
)


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_count_compression_round_trips(counts):
    assert decompressed(compress_counts(np.array(counts, np.int64))).tolist() == counts


@given(st.integers(0, 10**8), st.integers(1, 10**8), st.integers(2, 1000))
def test_levels_respect_fan_in_and_end_with_one_receiver_per_range(
    num_blocks, num_shards, fan_in
):
    levels = [*plan_aggregation_levels(num_blocks, num_shards, fan_in)]
    assert all(level.fan_in <= fan_in for level in levels)
    assert levels[-1].receivers == levels[-1].ranges >= num_shards
    assert [level.ranges_before for level in levels] == [
        1,
        *(level.ranges for level in levels[:-1]),
    ]


@pytest.mark.parametrize("blocks", [500, 15_000, 500_000, 50_000_000])
def test_rows_per_sender_and_hashes_per_receiver_do_not_grow_with_the_corpus(blocks):
    levels = [*plan_aggregation_levels(blocks, blocks // 3)]
    assert len(levels) <= 3
    assert all(level.ranges // level.ranges_before <= FAN_IN for level in levels)
    assert all(blocks / level.receivers < 3.1 for level in levels)


def test_rejects_fan_in_of_one():
    with pytest.raises(ValueError, match="two senders"):
        next(plan_aggregation_levels(10, 10, fan_in=1))


@pytest.mark.parametrize("fan_in, depth", [(30, 1), (6, 2), (4, 3)])
def test_each_block_receives_global_counts_for_its_hashes(spark, fan_in, depth):
    rng = np.random.default_rng(0)
    common_hashes = np.array([0, 2**64 - 1], np.uint64)
    rare_hashes = rng.integers(1, 2**64 - 1, 600, np.uint64)
    hashes = [
        rng.permutation([*common_hashes, *rng.choice(rare_hashes, size, replace=False)])
        for size in range(0, 90, 3)
    ]
    counts = [rng.choice([0, 1, 2**40], len(block_hashes)) for block_hashes in hashes]
    expected = Counter()
    for block_hashes, block_counts in zip(hashes, counts):
        expected.update(dict(zip(block_hashes.tolist(), block_counts.tolist())))

    first_level, *_ = levels = [*plan_aggregation_levels(len(hashes), 11, fan_in)]
    requests = pa.concat_tables(
        map(first_level.questions, range(len(hashes)), hashes, counts)
    )
    assert len(levels) == depth
    assert max(Counter(requests["receiver"].to_pylist()).values()) <= fan_in

    responses = resolve_count_requests(
        spark.createDataFrame(requests), levels
    ).toArrow()
    assert sum(responses["known"].to_pylist()) == len(+expected)
    for block_id, block_hashes in enumerate(hashes):
        totals = first_level.totals(
            block_hashes, responses.filter(responses["sender"].to_numpy() == block_id)
        )
        assert totals.tolist() == [expected[value] for value in block_hashes.tolist()]
