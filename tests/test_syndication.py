"""Tests for syndicated headline detection and its shuffle volume. All messages are synthetic."""

import pytest

from newslens.operators.headlines import find_syndicated_headlines
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_dataframe,
    count_shuffled_rows,
)

MESSAGES_SCHEMA = "message_id bigint, sent_at timestamp, source string, text string"


def make_messages_df(spark, num_rows: int, text_expr: str):
    return spark.range(num_rows, numPartitions=4).selectExpr(
        "id AS message_id",
        "timestamp_seconds(id) AS sent_at",
        "concat(id % 7, '.example') AS source",
        f"{text_expr} AS text",
    )


def test_texts_with_few_duplicates_are_shuffled_once(spark):
    result = find_syndicated_headlines(
        make_messages_df(spark, 10_000, "concat('story ', id % 9900)")
    )
    assert count_shuffled_rows(result) == 10_000
    assert_rows_equal(
        result.select("text", "sources"),
        [(f"story {story_id}", 2) for story_id in range(100)],
    )


def test_hot_key_is_preaggregated_before_shuffle(spark):
    result = find_syndicated_headlines(
        make_messages_df(spark, 10_000, "if(id % 5 = 0, 'hot', concat('story ', id))")
    )
    assert count_shuffled_rows(result) < 8_300
    assert_rows_equal(
        result.select("text", "sources", "first_source"), [("hot", 7, "0.example")]
    )


def test_preaggregates_before_shuffle_when_every_text_is_duplicated(spark):
    result = find_syndicated_headlines(
        make_messages_df(spark, 14_000, "concat('story ', id DIV 70)")
    )
    assert count_shuffled_rows(result) <= 2 * 7 * 200
    assert_rows_equal(result.select("sources"), [(7,)] * 200)


@pytest.mark.parametrize("copies", [1, 2, 500])
def test_edge_case_results_are_independent_of_duplicate_count(spark, copies):
    edge_case_rows = [
        (2, make_timestamp(hours=1), "a.example", "tie"),
        (1, make_timestamp(hours=1), "b.example", "tie"),
        (3, make_timestamp(hours=9), "b.example", "tie"),
        (4, make_timestamp(hours=2), "", "same id"),
        (4, make_timestamp(hours=3), "a.example", "same id"),
        (5, None, "a.example", "no time"),
        (6, make_timestamp(hours=4), "A.example", "no time"),
        *[
            (7, make_timestamp(), source, "one publisher")
            for source in (None, "key", "user", "a.example")
        ],
        *[
            (8, make_timestamp(), source, text)
            for source in "ab"
            for text in (None, "", " \u00a0", "x [Removed]")
        ],
    ]
    messages_df = make_dataframe(spark, MESSAGES_SCHEMA, edge_case_rows * copies).union(
        make_messages_df(spark, 3000, "concat('story ', id)")
    )
    expected = [
        ("tie", 2, "b.example", make_timestamp(hours=1), make_timestamp(hours=1)),
        ("same id", 2, "", make_timestamp(hours=2), make_timestamp(hours=3)),
        ("no time", 2, "a.example", make_timestamp(hours=4), make_timestamp(hours=4)),
    ]
    assert_rows_equal(find_syndicated_headlines(messages_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        find_syndicated_headlines(make_dataframe(spark, MESSAGES_SCHEMA, [])), []
    )
