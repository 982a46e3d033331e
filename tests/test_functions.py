"""Test column cleaning and parsing functions. All names, addresses and malformed values are synthetic."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, timestamp_micros

from matchlake.functions import contact, genders, ratings, text, times
from tests.support import at, make_df, rows

WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))


def apply_column_function(spark, function, inputs, data_type="string"):
    """Apply ``function`` to each input and return the results in order, converting structs to tuples."""
    result = function(F.col("value"))
    input_df = make_df(spark, f"number int, value {data_type}", list(enumerate(inputs)))
    output_df = input_df.select(
        "number", struct(*result) if isinstance(result, list) else result
    )
    return [
        _structs_to_tuples(value)
        for _, value in rows(output_df.toDF("number", "result"))
    ]


def _structs_to_tuples(value):
    if isinstance(value, dict):
        return tuple(value.values())
    return (
        [_structs_to_tuples(item) for item in value]
        if isinstance(value, list)
        else value
    )


CASES = {
    text.blank_to_null: {
        "": None,
        " \t\u00a0\x1f": None,
        " a ": " a ",
        "\u200b": "\u200b",
        None: None,
    },
    contact.email_key: {
        " JÖRG..K@Example.TEST\t": "jörg..k@example.test",
        "O\u0308@x": "o\u0308@x",
        "\u2003": None,
    },
    contact.phone_digits: {
        "+49 (0) 12-3, 45": "49012345",
        "０8": "０8",
        "keine": None,
        "²": None,
        None: None,
    },
    contact.name_parts: {
        "Berger  , Kim, Dr.": ("Berger", "Kim"),
        "Kim Berger": ("Kim Berger", None),
        ", Kim": (None, "Kim"),
        None: (None, None),
    },
    contact.address_parts: {
        "Am Alten  Weg\u00a012a, 01067, Dresden": (
            "Am Alten  Weg",
            "12a",
            "01067",
            "Dresden",
        ),
        "Marktplatz, 123, Halle, Saale": ("Marktplatz", None, None, "Halle"),
        "Am Markt, 1010, Wien": ("Am", "Markt", "1010", "Wien"),
        "Weg 12 a, 01067 Dresden": ("Weg 12", "a", None, None),
        "Hof\nWeg 3,123456": ("Hof\nWeg 3", None, None, None),
        "Hof\rWeg\n3": ("Hof\rWeg", "3", None, None),
        ",,": (None, None, None, None),
    },
    times.german_date: {
        "07.03.1990": date(1990, 3, 7),
        "7.3.1990": date(1990, 3, 7),
        "29.02.2000": date(2000, 2, 29),
        **dict.fromkeys(
            [
                "29.02.1900",
                "07.03.90",
                "1990-03-07",
                " 07.03.1990",
                "07.03.1990\n",
                "1.1.0000",
                "７.3.1990",
            ]
        ),
    },
    genders.gender_label: {
        " M ": "männlich",
        "Weibl.": "weiblich",
        "non-binary": "nonbinary",
        "Nicht Binär": "nicht binär",
        "mw": "mw",
        **dict.fromkeys(["NONE", "null", " ", None]),
    },
    genders.interest_labels: {
        "MW": ["männlich", "weiblich"],
        "wm": ["wm"],
        "m, w": ["m, w"],
        "none": [],
        None: [],
    },
    ratings.hobby_ratings: {
        "a b %91%; c%007%;": [("a b", 91), ("c", 7)],
        "a %-5%; %5%; b % 5%; c; d\ne %1%": [],
        "a %1% b %2%": [("a %1% b", 2)],
        "a %101%; a %2147483648%; a %５%": [("a", 101), ("a", None), ("a", None)],
        None: [],
    },
    times.parse_time: {
        "2024-03-01 07:00:01": at("2024-03-01 07:00:01"),
        "2024-03-01T09:00:01.25+02:00": at("2024-03-01 07:00:01.25"),
        "2024-03-10T02:30:00Z": at("2024-03-10 02:30:00"),
        "2024-03-01": at("2024-03-01"),
        **dict.fromkeys(
            [
                "",
                "soon",
                "2024-02-30",
                "2024-03-01Z",
                "2024-03-01 07:00",
                "2024-03-01 23:59:60",
                None,
            ]
        ),
        **dict.fromkeys(
            ["2024-03-01 07:00:01.1234567", " 2024-03-01", "2024-03-01 07:00:00+02:60"]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    examples = CASES[function]
    assert (
        dict(
            zip(examples, apply_column_function(spark, function, examples), strict=True)
        )
        == examples
    )


def test_signed_ratings_accept_one_minus_sign(spark):
    parsed = apply_column_function(
        spark,
        lambda col: ratings.hobby_ratings(col, signed=True),
        ["a %-5%; b %-0%; c %--1%; d %+1%"],
    )
    assert parsed == [[("a", -5), ("b", 0)]]


def test_gender_synonyms_can_be_overridden(spark):
    labels = apply_column_function(
        spark,
        lambda col: genders.gender_label(col, {"nonbinary": ["nicht binär"]}),
        ["Nicht binär", "m"],
    )
    assert labels == ["nonbinary", "m"]


def test_custom_timestamp_formats_are_parsed_as_utc(spark):
    parsed = apply_column_function(
        spark,
        lambda col: times.parse_time(col, ["d.M.yyyy HH:mm"]),
        ["1.3.2024 07:00", "2024-03-02", "x"],
    )
    assert parsed == [at("2024-03-01 07:00"), at("2024-03-02"), None]


def test_calendar_functions_use_utc(spark):
    def build_calendar_columns(timestamp):
        bucket = times.time_bucket(timestamp, timedelta(hours=1))
        return [
            times.utc_day(timestamp),
            times.utc_month(timestamp),
            times.add_calendar_months(timestamp, 12),
            timestamp_micros(bucket),
        ]

    assert apply_column_function(
        spark,
        build_calendar_columns,
        [at("2024-02-29 03:10"), at("1969-12-31 23:59:59.5")],
        "timestamp",
    ) == [
        (
            date(2024, 2, 29),
            date(2024, 2, 1),
            at("2025-02-28 03:10"),
            at("2024-02-29 03:00"),
        ),
        (
            date(1969, 12, 31),
            date(1969, 12, 1),
            at("1970-12-31 23:59:59.5"),
            at("1969-12-31 23:00"),
        ),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(WHITE_SPACE + "aÄßΣİ@.🙂\u200b"), min_size=30))
def test_email_normalization_matches_python(spark, emails):
    assert apply_column_function(spark, contact.email_key, emails) == [
        email.strip().lower() or None for email in emails
    ]
