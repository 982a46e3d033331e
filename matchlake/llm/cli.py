"""Run a corpus operator on Parquet tables and write the result to a new Parquet directory."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchlake.llm import (
    decontamination,
    language,
    lines,
    lm_scoring,
    mixing,
    ranked_search,
    simhash,
    substrings,
    top_k,
    toxicity,
    vector_dedup,
    whitening,
)
from matchlake.llm.token_counts import count_tokens
from matchlake.session import get_session


def cut_repeats(
    documents: DataFrame, window: int = substrings.WINDOW_WORDS
) -> DataFrame:
    """Remove duplicate word sequences after their first occurrence and list the removed spans."""
    return substrings.remove_duplicate_substrings(documents, window)


def strip_boilerplate(
    documents: DataFrame, site: str = "source", min_sites: int = lines.MIN_SITES
) -> DataFrame:
    """Remove boilerplate lines that appear on many sites."""
    return lines.strip_boilerplate(documents, lines.Spread(site, min_sites))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.RADIUS,
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return simhash.drop_near_duplicates(documents, shingle_words, radius)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = decontamination.WINDOW_WORDS,
) -> DataFrame:
    """Drop documents that share a word n-gram with the benchmark."""
    return decontamination.drop_contaminated(documents, benchmark, window)


def drop_toxic(
    documents: DataFrame, labels: DataFrame, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train a classifier on the labelled documents and drop documents that score as toxic."""
    return toxicity.drop_toxic(
        documents, toxicity.train_toxicity_model(documents, labels), threshold
    )


def identify_languages(documents: DataFrame, examples: DataFrame) -> DataFrame:
    """Train a classifier on the examples and predict the languages of the documents."""
    return language.identify_languages(
        documents, language.train_language_model(examples)
    )


def score(documents: DataFrame, train_where: str = "true") -> DataFrame:
    """Score each document with an n-gram model trained on the documents matching a SQL predicate."""
    return lm_scoring.score_documents(documents, expr(train_where))


def measure(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count each document's bytes and tokens."""
    return count_tokens(documents, tokenizer_file)


def search(queries: DataFrame, candidates: DataFrame, neighbours: int = 5) -> DataFrame:
    """Find the top-k candidates by inner product for each query vector."""
    return top_k.top_k_search(queries, candidates, neighbours)


def mix(documents: DataFrame, recipe: Path) -> DataFrame:
    """Select a training mix. The recipe is a JSON file with the fields of a Mixture."""
    return mixing.build_mixed_documents(
        documents, mixing.Mixture(**json.loads(recipe.read_text(encoding="utf-8")))
    )


def index(documents: DataFrame) -> DataFrame:
    """Build the search index used by the rank command."""
    return ranked_search.build_index(documents)


def rank(
    index: DataFrame, items: DataFrame, results: int = ranked_search.TOP_K
) -> DataFrame:
    """Find the top-k indexed documents by BM25 score for each item."""
    return ranked_search.search(index, items, results)


def whiten(vectors: DataFrame, components: int = whitening.COMPONENTS) -> DataFrame:
    """Project each vector onto the top principal components, scaled to unit variance."""
    whitened = whitening.whiten(vectors, whitening.fit_whitening(vectors, components))
    return whitened.selectExpr("vec_id", "whitened AS embedding")


def drop_similar_vectors(
    vectors: DataFrame, min_cosine: float = vector_dedup.MIN_COSINE
) -> DataFrame:
    """Keep one vector from each group of near-duplicates."""
    return vector_dedup.drop_near_duplicate_vectors(vectors, min_cosine)


COMMANDS = (
    cut_repeats,
    strip_boilerplate,
    drop_near_duplicates,
    decontaminate,
    drop_toxic,
    identify_languages,
    score,
    measure,
    search,
    mix,
    index,
    rank,
    whiten,
    drop_similar_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Its parameters map to CLI arguments: those with defaults are options, and DataFrames are paths."""
    args = vars(_build_parser().parse_args(argv))
    command, output_path, table_params = (
        args.pop(name) for name in ("command", "output", "tables")
    )
    spark = spark or get_session()
    command(
        **args | {name: spark.read.parquet(args[name]) for name in table_params}
    ).write.parquet(output_path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m matchlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        table_params = []
        for name, param in inspect.signature(command, eval_str=True).parameters.items():
            if param.annotation is DataFrame:
                table_params.append(name)
                subparser.add_argument(name, help="a Parquet table")
            elif param.default is param.empty:
                subparser.add_argument(name, type=param.annotation, help="a local file")
            else:
                option = f"--{name.replace('_', '-')}"
                subparser.add_argument(
                    option,
                    type=param.annotation,
                    default=param.default,
                    help="(%(default)s)",
                )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(command=command, tables=table_params)
    return parser
