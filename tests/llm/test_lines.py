"""Test boilerplate detection and removal based on each line's distinct site count."""

import random
from collections import defaultdict

from pyspark.sql.functions import col, expr

from matchlake.llm.lines import (
    Spread,
    find_boilerplate_lines,
    remove_boilerplate,
    strip_boilerplate,
)
from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import make_df, rows

PAGES = [
    (1, "Menu\nfirst\n\nour motto\nMenu", "en", "a", 26),
    (2, "our motto\n\n Menu\r\ntwo sites", "en", "b", 27),
    (3, "our motto\n\ntwo sites", "en", "a", 20),
    (4, "Menu\n", "en", "c", 5),
    (5, "two sites\nMenu\nmenu", None, None, None),
    (6, None, "en", "d", None),
]


def test_removes_only_lines_that_reach_the_site_threshold(spark):
    assert rows(
        remove_boilerplate(make_df(spark, DOCUMENTS_SCHEMA, PAGES), Spread(min_sites=3))
    ) == [
        (1, "first\n\nour motto", 5, 2),
        (2, "our motto\n\ntwo sites", 4, 1),
        (3, "our motto\n\ntwo sites", 3, 0),
        (4, "", 2, 1),
        (5, "two sites\nmenu", 3, 1),
        (6, None, 0, 0),
    ]


def test_strip_boilerplate_updates_n_chars(spark):
    assert rows(
        strip_boilerplate(make_df(spark, DOCUMENTS_SCHEMA, PAGES), Spread(min_sites=3))
    ) == [
        (1, "first\n\nour motto", "en", "a", 16),
        (2, "our motto\n\ntwo sites", "en", "b", 20),
        PAGES[2],
        (4, "", "en", "c", 0),
        (5, "two sites\nmenu", None, None, 14),
        PAGES[5],
    ]


def test_all_boilerplate_document_is_preserved_only_if_another_has_the_same_text(spark):
    # The texts are synthetic test data.
    poem = "roses are red\nviolets are blue"
    text_with_footer = "news\nMenu"
    texts = [
        poem,
        poem,
        poem,
        "Menu",
        "Menu\nroses are red",
        text_with_footer,
        text_with_footer,
    ]
    pages = [
        (n, text, "en", site, len(text))
        for n, (text, site) in enumerate(zip(texts, "abcabcc", strict=True))
    ]
    duplicate_row = pages[3]
    stripped = strip_boilerplate(
        make_df(spark, DOCUMENTS_SCHEMA, [*pages, duplicate_row]), Spread(min_sites=3)
    )
    expected = [poem, poem, poem, "", "", "news", "news"]
    assert rows(stripped, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(expected)
    ]


def test_threshold_is_exact_with_low_precision_sketches(spark):
    lines = spark.range(1, 900).select(
        col("id").alias("line_hash"), expr("explode(sequence(1, id)) AS n")
    )
    lines = lines.selectExpr("line_hash", "concat(line_hash, '-', n) AS site")
    boilerplate = rows(
        find_boilerplate_lines(lines.union(lines), min_sites=300, sketch_bits=7)
    )
    assert [line_hash for line_hash, _, _ in boilerplate] == list(range(300, 900))
    assert all(
        site_count == line_hash
        for line_hash, site_count, is_exact in boilerplate
        if is_exact
    )
    assert any(
        site_count != line_hash
        for line_hash, site_count, is_exact in boilerplate
        if not is_exact
    )


def test_removal_matches_set_based_reference_on_random_pages(spark):
    rng = random.Random(1)
    sites_by_line = defaultdict(set)

    def generate_line():
        return rng.choice(["", " ", "\t"]) + rng.choice(
            ["", *[f"line {int(rng.paretovariate(0.4))}"] * 9]
        )

    pages = [
        (
            n,
            [generate_line() for _ in range(rng.randrange(1, 12))],
            rng.choice([None, *range(300)]),
        )
        for n in range(1500)
    ]
    for _, lines, site in pages:
        for line in lines:
            sites_by_line[line.strip()] |= {site} - {None}
    expected = []
    for doc_id, lines, _ in pages:
        retained_lines = [
            line
            for line in lines
            if not line.strip() or len(sites_by_line[line.strip()]) < 40
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    input_rows = [(doc_id, "\n".join(lines), site) for doc_id, lines, site in pages]
    documents = make_df(spark, "doc_id long, text string, site int", input_rows)
    assert (
        rows(remove_boilerplate(documents, Spread("site", 40, sketch_bits=6)))
        == expected
    )
