"""Performance tests for suppressing erased users. All users, messages and keys are synthetic."""

from functools import partial

from matchlake.functions.text import normalize_text
from matchlake.operators import joins
from matchlake.privacy import suppression
from tests.support import (
    final_plan,
    make_df,
    rows,
    settings,
    values,
    collect_job_metrics,
)

KEY = b"0123456789abcdef"


def test_suppression_lookup_hashes_each_email_once(spark):
    emails_df = spark.range(50).selectExpr(
        "concat('u', nullif(id, 9), '@x.test') AS email_key"
    )
    email_hash = suppression.hmac_sha256(emails_df["email_key"], KEY).alias("entry")
    entries_df, _ = joins.measured(
        emails_df.filter("email_key = 'u0@x.test'").select(email_hash)
    )
    suppressed_df = suppression.find_suppressed_rows(
        emails_df, {suppression.SUPPRESSION_LIST: entries_df}, KEY
    )
    # One HMAC takes two sha2 calls: an inner and an outer digest.
    assert final_plan(suppressed_df).count("sha2(") == 2
    assert rows(suppressed_df) == [("u0@x.test",)]


def test_emails_are_prefiltered_before_shuffle_for_large_suppression_list(
    spark, monkeypatch
):
    emails_df = spark.range(20_000).selectExpr(
        "id", "concat('u', id, '@x.test') AS email_key"
    )
    email_hash = suppression.hmac_sha256(emails_df["email_key"], KEY).alias("entry")
    entries_df, _ = joins.measured(emails_df.filter("id < 100").select(email_hash))
    monkeypatch.setattr(suppression, "prefilter", partial(joins.prefilter, max_bytes=0))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        suppressed_df = suppression.find_suppressed_rows(
            emails_df, {suppression.SUPPRESSION_LIST: entries_df}, KEY
        )
        assert collect_job_metrics(spark, suppressed_df.collect).shuffled_rows < 500
    assert values(suppressed_df, "id") == [*range(100)]


def test_normalize_text_matches_python_strip_and_lower(spark):
    edge_chars = [
        "",
        " ",
        "\t",
        "\x00",
        "\x1c",
        "!",
        "A",
        "~",
        "\x7f",
        "\x85",
        "\xa0",
        "Ä",
        "　",
        "🙂",
    ]
    texts = sorted(
        {
            prefix + middle + suffix
            for prefix in edge_chars
            for middle in ("", "b C")
            for suffix in edge_chars
        }
    )
    normalized_df = make_df(spark, "text string", [(None,), *zip(texts)]).select(
        "text", normalize_text("text")
    )
    assert rows(normalized_df) == [
        (None, None),
        *((text, text.strip().lower() or None) for text in texts),
    ]
