"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from tests.llm.support import CLASHING_NAMES, EDGE_CASE_CORPUS, write_corpus


@pytest.fixture(scope="session")
def corpora(tmp_path_factory):
    """Return corpus folders by name. ``messy`` is ``odd`` with every row duplicated, null ids, and extra columns."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    messy_tables = {name: rows * 2 for name, rows in EDGE_CASE_CORPUS.items()}
    messy_tables["documents"] += [
        (None, "no id", "en", "src1"),
        (9, "a smaller text under a used id", "es", "src9"),
    ]
    messy_tables["embeddings"] += [(None, [9.0, 9.0])]
    messy_tables["labels"] += [(None, 1)]
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "odd": write_corpus(tmp_path_factory.mktemp("odd-corpus"), **EDGE_CASE_CORPUS),
        "messy": write_corpus(
            tmp_path_factory.mktemp("messy-corpus"), CLASHING_NAMES, **messy_tables
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus")),
    }


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])
