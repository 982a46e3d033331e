"""Test every corpus CLI command on a few synthetic documents."""

import pyarrow.parquet as pq
import pytest

from matchlake.llm.cli import main
from matchlake.llm.queries import TOKENIZER_FILE
from tests.llm.support import TABLE_SCHEMAS, write_corpus
from tests.support import rows, started_together

CASES = {
    "cut-repeats {documents} --window 2": ("text", ["green", "red fish menu"]),
    "strip-boilerplate {documents} --min-sites 2": ("text", ["green fish", "red fish"]),
    "drop-near-duplicates {documents} --radius 60": ("doc_id", [1]),
    "decontaminate {documents} {benchmark}": ("doc_id", [2]),
    "drop-toxic {documents} {labels}": ("doc_id", [1, 2]),
    "identify-languages {documents} {documents}": ("lang_pred", ["en", "en"]),
    "score {documents} --train-where doc_id=1": ("n_known", [3, 4]),
    "measure {documents} {tokenizer}": ("n_tokens", [4, 4]),
    "search {embeddings} {embeddings} --neighbours 1": ("vec_id", [2, 3, 3]),
    "mix {documents} {recipe}": ("doc_id", [2, 2]),
}


@pytest.fixture(scope="module")
def outputs(request, spark, tmp_path_factory, tokenizer_dir):
    folder = tmp_path_factory.mktemp("commands")
    write_corpus(
        folder,
        documents=[
            (1, "red fish\nmenu", "en", "a"),
            (2, "green fish\nmenu", None, "b"),
        ],
        benchmark=[(1, "Red fish!")],
        embeddings=[(vec_id, [float(vec_id)]) for vec_id in (1, 2, 3)],
    )
    paths = {name: folder / f"{name}.parquet" for name in TABLE_SCHEMAS}
    paths |= {
        "tokenizer": tokenizer_dir / TOKENIZER_FILE,
        "recipe": folder / "recipe.json",
    }
    paths["recipe"].write_text('{"source_weights": {"a": 0}}')

    def run_command(line):
        args = [arg.format(**paths) for arg in line.split()]
        main([*args, str(folder / args[0])], spark)
        return pq.read_table(folder / args[0])

    with started_together(request, run_command) as futures:
        yield futures


@pytest.mark.parametrize("line", CASES)
def test_command_writes_expected_output(request, outputs, line):
    column, expected = CASES[line]
    assert [
        value
        for (value,) in rows(outputs[request.node.nodeid].result().select([column]))
    ] == expected
