"""Test column functions against hand-computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from newslens.functions import columns, dates, payloads, ratings, text, urls
from tests.odd_tables import MALFORMED_JSON_OBJECTS
from tests.support import make_timestamp, make_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) pairs."""

    def assert_cases(column_fn, cases, input_type="string"):
        df = make_dataframe(
            spark, f"value {input_type}", [(value,) for value, _ in cases]
        )
        results = df.select(column_fn(col("value"))).toArrow()[0].to_pylist()
        assert [
            (value, result) for (value, _), result in zip(cases, results, strict=True)
        ] == cases

    return assert_cases


def test_hostname(check):
    check(
        urls.hostname,
        [
            ("https://www.example.com/a", "example.com"),
            ("http://blog.example.com:8080/a", "blog.example.com"),
            ("example.com/a", "example.com"),
            ("https://example.com?x=1", "example.com?x=1"),
            ("ftp://example.com/a", "ftp"),
            ("HTTPS://Example.com", "HTTPS"),
            ("/threads/1", "user"),
            ("", "user"),
            (None, "user"),
        ],
    )


def test_page_number_reads_only_page_query_parameter(check):
    check(
        urls.page_number,
        [
            ("/list?page=1024", 1024),
            ("/list?per_page=50&page=7&sort=date#page=9", 7),
            ("/list?per_page=50", None),
            ("/list#?page=3", None),
            ("/a&page=3", None),
            ("?page=3x", None),
            (None, None),
        ],
    )


def test_tokens(check):
    check(
        text.tokens,
        [
            ("Low-tax plan, 5%", ["Low", "-", "tax", "plan", ",", "5", "%"]),
            ("Cafe\u0301\u00a0🎉🎉", ["Cafe\u0301", "🎉", "🎉"]),
            (" \t\u2003\u0085", []),
            (None, []),
        ],
    )


def test_is_blank(check):
    check(
        text.is_blank,
        [
            (None, True),
            ("", True),
            ("\u00a0\n", True),
            ("\u200b", False),
            (" a ", False),
        ],
    )


def test_entities(check):
    long_title_case_text = " ".join(["Word"] * 50_000)
    check(
        text.entities,
        [
            ("Alba meets Alba in Port Brill", ["Alba", "Port Brill"]),
            (
                "iPhone sales in New\u00a0Alba and  Old  Brill",
                ["Phone", "New", "Alba", "Old", "Brill"],
            ),
            (long_title_case_text, [long_title_case_text]),
            ("no names", []),
            (None, []),
        ],
    )


def test_entity_words(check):
    check(
        text.entity_words,
        [
            ("New Alba meets New Brill", ["new", "alba", "new", "brill"]),
            ("São Paulo and G7", ["so", "paulo", "g7"]),
            ("Нилу Alba", ["alba"]),
            (None, []),
        ],
    )


def test_parse_tags(check):
    check(
        text.parse_tags,
        [
            (
                """['Budget', "Workers' Rights",'Tax, "Jobs"']""",
                ["Budget", "Workers' Rights", 'Tax, "Jobs"'],
            ),
            ("['Budget', Local]", []),
            ("'Budget'", []),
            ("[]", []),
            (None, []),
        ],
    )


def test_parse_mixed_date(check):
    invalid = [
        "2023-02-29",
        "13/1/2023",
        "April 31st, 2022",
        "Sept 3, 2019",
        "2024",
        "2024-6-3",
        "junk",
        "",
        None,
    ]
    check(
        dates.parse_mixed_date,
        [
            (" June 30th, 2024 ", date(2024, 6, 30)),
            ("August 1st, 2020", date(2020, 8, 1)),
            ("Dec 3, 2019", date(2019, 12, 3)),
            ("May 2nd, 2021", date(2021, 5, 2)),
            ("7/4/2023", date(2023, 7, 4)),
            ("02/29/2024", date(2024, 2, 29)),
            ("2024-06-30T23:59:59", date(2024, 6, 30)),
            *[(value, None) for value in invalid],
        ],
    )


def test_parse_utc_instant(check):
    invalid = [
        "2024-02-30T09:15:00Z",
        "2024-07-03T24:00:00Z",
        "2024-07-03 09:15:00",
        "2024-07-03T09:15:00Z\n",
        None,
    ]
    check(
        dates.parse_utc_instant,
        [
            ("2024-07-01T09:15:00Z", make_timestamp(hours=9.25)),
            *[(value, None) for value in invalid],
        ],
    )


def test_utc_day_ignores_session_time_zone(check):
    check(
        dates.utc_day,
        [
            (make_timestamp(microseconds=-1), date(2024, 6, 30)),
            (make_timestamp(hours=23), date(2024, 7, 1)),
        ],
        "timestamp",
    )


def test_bias_from_image(check):
    check(
        ratings.bias_from_image,
        [
            ("/img/bias-left.png", "left"),
            ("bias-leaning-left.png", "leaning left"),
            ("bias-right.png?v=3", "right"),
            ("bias-leaning-right.png", "leaning right"),
            ("other.png", "center"),
            (None, None),
        ],
    )


def test_argmax_returns_first_index_on_ties(check):
    check(
        columns.argmax,
        [([0.1, 0.7, 0.7], 1), ([-1.0], 0), ([], None), (None, None)],
        "array<double>",
    )


def test_parse_json_object_requires_single_complete_object(check):
    check(
        lambda value: payloads.parse_json_object(value, {"word": "string"}),
        [
            (
                ' {"other": [1, {"word": "x"}], "word": "caf\\u00e9"}\n',
                {"word": "café"},
            ),
            ("{}", {"word": None}),
            *[(malformed_json, None) for malformed_json in MALFORMED_JSON_OBJECTS],
        ],
    )


def test_headline_json_preserves_field_order_and_omits_nulls(spark):
    schema = "bias_rating array<string>, category string, sentiment array<string>, heading string, source string"
    df = make_dataframe(
        spark, schema, [([], "General", ["neutral"], 'É "a"\\\n🎉', None)]
    )
    expected = '{"heading":"É \\"a\\"\\\\\\n🎉","sentiment":["neutral"],"category":"General","bias_rating":[]}'
    assert df.select(payloads.headline_json()).first()[0] == expected
