"""Test the pipeline stages on documents with injected defects and on edge-case and empty corpora."""

from concurrent.futures import ThreadPoolExecutor

from corpus_pipeline import STAGES, run
from matchlake.llm.corpus import checkpoint_step, read_table
from tests.llm.support import CLASHING_NAMES, random_text, write_corpus
from tests.support import assert_tables_equal, rows


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    clean = {n: random_text(n, 60) for n in range(60)}
    # "grumblewart" is a made-up toxic term for this test.
    toxic = {n: f"{random_text(n, 60)} grumblewart" for n in range(100, 120)}
    duplicates = {
        200: random_text(200, 3000),
        201: random_text(200, 3000) + " more",
        **dict.fromkeys(range(202, 210), random_text(202, 60)),
    }
    contaminated = {300: f"{random_text(300, 50)} {random_text(999, 10)}"}
    texts = (
        {n: text + "\nAccept all cookies" * (n < 10) for n, text in clean.items()}
        | toxic
        | duplicates
        | contaminated
    )
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", f"src{n % 20}", len(text)) for n, text in texts.items()
        ],
        labels=[(n, int(n in toxic)) for n in [*range(10, 50), *range(100, 116)]],
        benchmark=[(1, random_text(999, 30))],
    )

    docs = read_table(spark, data_dir, "documents")
    texts_by_stage = {}
    schema = docs.dtypes
    for name, stage in STAGES:
        assert docs.dtypes == schema
        docs = checkpoint_step(stage(spark, docs, data_dir))
        texts_by_stage[name] = dict(rows(docs, "doc_id", "text"))

    originals = {200: duplicates[200], 202: duplicates[202]}
    assert texts_by_stage["toxicity"] == {
        n: text for n, text in texts.items() if n not in toxic
    }
    assert texts_by_stage["line_dedup"] == clean | duplicates | contaminated
    assert texts_by_stage["near_dedup"] == clean | originals | contaminated
    assert texts_by_stage["decontamination"] == clean | originals
    mixed = rows(docs, "doc_id", "text", "tokens_taken")
    assert all(
        text == " ".join(texts_by_stage["decontamination"][n].split()[:tokens_taken])
        for n, text, tokens_taken in mixed
    )
    assert docs.selectExpr("sum(tokens_taken)").first()[0] == 61 * 60 + 3000


def test_dirty_rows_do_not_change_output_and_empty_input_returns_no_rows(
    spark, corpora
):
    with ThreadPoolExecutor() as pool:
        edge_case_result, dirty_result, empty_result = pool.map(
            lambda name: run(spark, corpora[name]).toArrow(), ["odd", "messy", "empty"]
        )
    assert len(edge_case_result) > len(empty_result) == 0
    assert set(CLASHING_NAMES) <= set(dirty_result.column_names)
    assert_tables_equal(
        dirty_result.select(edge_case_result.column_names), edge_case_result
    )
