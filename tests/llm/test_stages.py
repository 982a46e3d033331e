"""Test resuming a pipeline from persisted stage outputs."""

import pytest

from matchlake.llm.stages import run_stages, summarize_stage_sizes
from tests.llm.support import write_corpus
from tests.support import rows, values


def test_restart_runs_only_stages_with_missing_output_or_changed_input(store, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, "a"), (2, "äb"), (3, None), (4, "abcd")]
    )
    executed_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            executed_stages.append(doc_id)
            return docs.filter(f"doc_id <> {doc_id}")

        return f"without_{doc_id}", stage

    failing_stage = "without_2", lambda spark, docs, data_dir: docs.filter(
        "assert_true(doc_id < 4, 'made up') IS NULL"
    )
    with pytest.raises(Exception, match="made up"):
        run_stages([make_drop_stage(1), failing_stage], corpus_dir, store)

    results = run_stages([make_drop_stage(1), make_drop_stage(2)], corpus_dir, store)
    assert executed_stages == [1, 2]
    assert rows(summarize_stage_sizes(results)) == [
        (0, "documents", 4, 8),
        (1, "without_1", 3, 7),
        (2, "without_2", 2, 4),
    ]

    extended_pipeline = [make_drop_stage(1), make_drop_stage(4), make_drop_stage(2)]
    for _ in range(2):
        assert values(
            run_stages(extended_pipeline, corpus_dir, store)["without_2"], "doc_id"
        ) == [3]
        assert executed_stages == [1, 2, 4, 2]
