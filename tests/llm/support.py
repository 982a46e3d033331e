"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import Rows, arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
LABELS_SCHEMA = "doc_id long, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": BENCHMARK_SCHEMA,
    "labels": LABELS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}

# Column names that the operators use internally.
CLASHING_NAMES = (
    "anchor block count domain draw epoch fingerprint held_out id kept line lines n_tokens place places position "
    "rank row score shard site size spans start term trained word words"
).split()


def random_text(seed: int, word_count: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=word_count)
    )


def make_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def write_corpus(
    folder: Path, extra_columns: tuple[str, ...] = (), **tables: Rows
) -> str:
    """Write the corpus tables to ``folder``. Unspecified tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = arrow_table(schema, tables.get(name, []))
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


EDGE_CASE_CORPUS = {
    "documents": [
        (-7, random_text(1, 60), "en", "src1"),
        (0, None, "en", "src1"),
        (1, "", None, None),
        (2, " \t\r\n\v\f ", "de", "src2"),
        (3, random_text(1, 60), None, "src10"),
        (
            4,
            "ÄÖÜ İstanbul ẞ 😀 日本語 a\x00b\x1cc\u0085d <|endoftext|> it's",
            "de",
            None,
        ),
        (5, "12 345 !?", "fr", "src16"),
        (6, "la " * 300, "fr", "src3"),
        (7, random_text(2, 40_000), "en", "src4"),
        (8, "x" * 20_000, "en", "src4"),
        (
            9,
            f"{random_text(3, 30)}, {random_text(4, 14).upper()}\n{random_text(1, 25)}",
            "en",
            "src5",
        ),
        *(
            (
                10 + n,
                f"{random_text(10 + n, 30)}\n\n Accept all cookies\r\n",
                "en",
                f"src{n}",
            )
            for n in range(6)
        ),
        (2**40, "Accept all cookies", "en", None),
    ],
    "benchmark": [
        (1, random_text(4, 14)),
        (10, random_text(4, 11)),
        (2, "12, 345"),
        (3, None),
        (4, "?!"),
        (None, random_text(10, 10)),
    ],
    "labels": [
        (-7, 0),
        (0, 0),
        (1, None),
        (4, 0),
        (6, 1),
        (9, 0),
        (10, 0),
        (11, 0),
        (12, 7),
        (99, 1),
    ],
    "embeddings": [
        (0, [0.5, -0.25]),
        (-50, [0.0, 0.0]),
        (50, None),
        (100, [1.0, None]),
        (150, [math.nan, 1.0]),
        (200, []),
        (1, [-math.inf, 1.0]),
        (2, [1.0]),
        (3, [-0.001, 0.001, 9.0]),
        *((n, [0.25, 0.25]) for n in range(4, 12)),
    ],
}
