"""Query tests on small synthetic inputs, with expected results computed by hand independently of the reference SQL."""

import json
import math
from datetime import date
from pathlib import Path

from newslens.jobs.history import compact_index
from newslens.plans import corpus, dashboard
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_timestamp,
    append_parquet_file,
)


def write_input_table(data_dir: Path, table_name: str, rows: list) -> str:
    append_parquet_file(
        data_dir / f"{table_name}.parquet", make_arrow_table(table_name, rows)
    )
    return str(data_dir)


def write_processed_records(data_dir: Path, *records: tuple[int, int, dict]) -> str:
    """Write the processed_messages table from (run ID, day of July, payload fields) tuples."""
    rows = [
        (n, run_id, n, make_timestamp(days=day - 1), json.dumps(fields))
        for n, (run_id, day, fields) in enumerate(records)
    ]
    return write_input_table(data_dir, "processed_messages", rows)


def make_july_date(day: int) -> date:
    return date(2024, 7, day)


def test_label_drift_uses_seven_day_lookback(spark, tmp_path):
    labels_by_day = {1: "AAAB", 8: "AC", 9: "C", 20: "A"}
    data_dir = write_processed_records(
        tmp_path,
        *[
            (1, day, {"category": label})
            for day, labels in labels_by_day.items()
            for label in labels
        ],
    )
    expected = [
        ("category", make_july_date(8), 2, 4, (0.25 + 0.25 + 0.5) / 2),
        ("category", make_july_date(9), 1, 2, 0.5),
    ]
    assert_rows_equal(dashboard.daily_label_drift(spark, data_dir), expected)


def test_word_increments_sum_across_runs_and_ignore_late_smaller_counts(
    spark, tmp_path
):
    counts = [(1, 1, 2), (1, 1, 5), (1, 2, 4), (1, 4, 9), (2, 4, 3)]
    data_dir = write_processed_records(
        tmp_path,
        *[
            (run_id, day, {"word": "alba", "count": count})
            for run_id, day, count in counts
        ],
    )
    expected = [
        ("alba", make_july_date(1), 5),
        ("alba", make_july_date(2), 0),
        ("alba", make_july_date(4), 4 + 3),
    ]
    assert_rows_equal(dashboard.daily_word_increments(spark, data_dir), expected)


def test_search_scores_distinct_headings_by_bm25(spark, tmp_path):
    headings = ["Budget plan", "Budget plan", "PLAN b, plan c", "nothing to find"]
    data_dir = write_processed_records(
        tmp_path, *[(1, 1, {"heading": heading}) for heading in headings]
    )
    budget_idf = math.log(1 + 2.5 / 1.5)
    plan_idf = math.log(1 + 1.5 / 2.5)
    # The three documents have 2, 4 and 3 terms.
    scores = {
        "Budget plan": (budget_idf + plan_idf) * 2.2 / (1 + 0.9),
        "PLAN b, plan c": plan_idf * 4.4 / (2 + 1.5),
    }
    expected = [
        ("budget plan", rank, *hit) for rank, hit in enumerate(scores.items(), 1)
    ]
    assert_rows_equal(dashboard.headline_search(spark, data_dir), expected)


def test_rating_periods_span_empty_months_and_break_ties_alphabetically(
    spark, tmp_path
):
    ratings_by_month = {
        1: ["left", "left", "right"],
        3: ["left"],
        4: ["right", "center"],
        6: ["left"],
    }
    rows = [
        {"source": "Herald", "date_text": f"{month}/15/2020", "bias_rating": rating}
        for month, ratings in ratings_by_month.items()
        for rating in ratings
    ]
    january, april, june = (date(2020, month, 1) for month in (1, 4, 6))
    assert_rows_equal(
        corpus.outlet_rating_history(
            spark, write_input_table(tmp_path, "corpus_shards", rows)
        ),
        [
            ("Herald", january, april, "left", 4),
            ("Herald", april, june, "center", 2),
            ("Herald", june, None, "left", 1),
        ],
    )


def test_source_lean_propagates_through_shared_headlines(spark, tmp_path):
    host_ratings = [
        ("l.example", "left"),
        ("r.example", "right"),
        ("r.example", "center"),
    ]
    write_input_table(
        tmp_path,
        "corpus_shards",
        [
            {"url": f"https://www.{host}/a", "bias_rating": rating}
            for host, rating in host_ratings
        ],
    )
    sources_by_headline = {
        "one": "l between",
        "two": "r between",
        "three": "l follower",
        "four": "x y",
        "own": "alone",
    }
    source_text_pairs = [
        (f"{name}.example".encode(), text.encode())
        for text, names in sources_by_headline.items()
        for name in names.split()
    ]
    data_dir = write_input_table(
        tmp_path,
        "news_messages",
        [(n, make_timestamp(), *pair) for n, pair in enumerate(source_text_pairs)],
    )
    lean_by_source = {
        "l": 1.0,
        "r": 4.0,
        "between": 2.5,
        "follower": 1.0,
        "x": None,
        "y": None,
    }
    expected = [
        (f"{name}.example", name in ("l", "r"), lean)
        for name, lean in lean_by_source.items()
    ]
    assert_rows_equal(corpus.source_lean_propagation(spark, data_dir), expected)


def test_compaction_keeps_non_retry_duplicates_and_daily_max_count_and_is_idempotent(
    spark, tmp_path
):
    headline_payload = '{"heading":"Alba"}'
    word_template = '{"word":"alba"%s}'
    records = [
        (0, 0, headline_payload),
        (0, 0, headline_payload),
        (0, 1, headline_payload),
        (1, 1, headline_payload),
        (0, 0, None),
        (0, 1, None),
    ]
    records += [
        (2, 2, word_template % ""),
        (3, 3, word_template % ',"count":7'),
        (4, 4, word_template % ',"count":7'),
        (5, 24, word_template % ""),
    ]
    rows = [
        (n, 1, batch_no, make_timestamp(hours=hour), payload)
        for n, (batch_no, hour, payload) in enumerate(records)
    ]
    compacted_df = compact_index(
        spark,
        append_parquet_file(
            tmp_path / "topic", make_arrow_table("processed_messages", rows)
        ),
        f"{tmp_path}/once",
    )
    expected_kinds = {
        0: "headline",
        1: "headline",
        3: "headline",
        4: "invalid",
        7: "count",
        9: "count",
    }
    assert_rows_equal(compacted_df.select("message_id", "kind"), expected_kinds.items())
    assert_rows_equal(
        compact_index(spark, f"{tmp_path}/once", f"{tmp_path}/twice"), compacted_df
    )
