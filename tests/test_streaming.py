"""Streaming jobs produce the same results regardless of arrival order, batch boundaries, retries and restarts."""

import json
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count

from newslens.models import naive_bayes, versions
from newslens.operators import records
from newslens.sources.text_files import PIPE, read_csv_by_name, write_csv
from newslens.streaming import (
    collect,
    enrich,
    index,
    monitor,
    panels,
    pickups,
    repeats,
    replay,
    stories,
)
from newslens.streaming.runner import StreamRunConfig
from tests.odd_tables import TEXTS
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_timestamp,
    make_dataframe,
    append_parquet_file,
    collect_sorted_rows,
)


def delete_last_commits(checkpoint: Path) -> None:
    """Delete each stream's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def make_messages_table(*rows: tuple):
    return make_arrow_table(
        "news_messages",
        [
            (message_id, sent_at, b"a.example", text.encode())
            for message_id, sent_at, text in rows
        ],
    )


def labels_and_json(topic):
    columns = [
        "record.sentiment",
        "record.category",
        "record.bias_rating",
        col("payload").alias("value"),
    ]
    return records.with_parsed_record(topic.read()).select("message_id", *columns)


def dashboard_counts(stored):
    grouped = records.select_headline_records(stored).groupBy(
        "source", "category", "sentiment", "bias_rating"
    )
    return grouped.agg(count("*").alias("headlines"))


def as_text(topic):
    return topic.read_as_text()


def current_rows(table):
    return table.read()


def unchanged(rows):
    return rows


FEEDS = {"responses": "feed_responses", "posts": "forum_posts"}
HEADLINES = {"topic": "news_messages"}
PROCESSED = {"topic": "processed_messages"}
# Maps the query whose SQL defines the expected result to (job, source table per input, output reader).
RESTART_CASES = {
    "collect_feed_headlines": (
        collect.collect_feed,
        {"responses": "feed_responses"},
        as_text,
    ),
    "collect_forum_headlines": (
        collect.collect_forum,
        {"posts": "forum_posts"},
        as_text,
    ),
    "collect_all_headlines": (collect.collect_all, FEEDS, as_text),
    "label_stream_with_supplied_models": (enrich.label, HEADLINES, labels_and_json),
    "running_entity_word_counts": (
        enrich.count_words,
        HEADLINES,
        lambda topic: records.get_final_counts(topic.read()),
    ),
    "index_processed_stream": (index.index_records, PROCESSED, unchanged),
    "feeds_to_dashboard": (index.feeds_to_index, FEEDS, dashboard_counts),
    "stream_hourly_label_counts": (panels.keep_hourly_counts, PROCESSED, current_rows),
    "stream_word_totals_upsert": (panels.keep_word_totals, PROCESSED, current_rows),
    "stream_sliding_top_words": (panels.keep_top_words, HEADLINES, current_rows),
    "stream_source_sessions": (panels.keep_sessions, HEADLINES, current_rows),
    "stream_ingest_metrics": (monitor.record_metrics, HEADLINES, monitor.total_metrics),
    "stream_dedup_expiring": (repeats.suppress_repeats, HEADLINES, current_rows),
    "stream_forum_pickups": (
        pickups.match_pickups,
        {**HEADLINES, "posts": "forum_posts"},
        unchanged,
    ),
}


@pytest.fixture
def run(tmp_path, setting) -> StreamRunConfig:
    setting("spark.sql.shuffle.partitions", 2)
    return StreamRunConfig(str(tmp_path / "checkpoint"))


def fit_tiny_model(spark, **text_by_label: str):
    return naive_bayes.fit(
        make_dataframe(spark, "label string, text string", text_by_label.items())
    )


def test_enrich_publishes_headlines_and_only_updated_counts(spark, tmp_path, run):
    models_dir = tmp_path / "models"
    fit_tiny_model(spark, positive="wins", negative="loses").save(
        spark, f"{models_dir}/sentiment"
    )
    fit_tiny_model(spark, Sports="wins", Politics="loses").save(
        spark, f"{models_dir}/category"
    )
    fit_tiny_model(spark, left="alba", right="brill").save(spark, f"{models_dir}/bias")

    def append_and_run(*texts: str):
        topic = append_parquet_file(
            tmp_path / "topic",
            make_messages_table(*[(0, make_timestamp(), text) for text in texts]),
        )
        return enrich.enrich(
            spark, topic, str(models_dir), str(tmp_path / "output"), run
        )

    def make_headline_record(heading, sentiment, category, rating):
        labels = {"sentiment": sentiment, "category": category, "bias_rating": rating}
        return {"source": "a.example", "heading": heading, **labels}

    append_and_run("Alba wins", "Brill loses")
    delete_last_commits(tmp_path / "checkpoint")
    output = append_and_run("Alba wins", "\u00a0")
    expected = [
        (0, make_headline_record("Alba wins", ["positive"], "Sports", ["left"])),
        (0, make_headline_record("Brill loses", ["negative"], "Politics", ["right"])),
        (0, {"word": "alba", "count": 1}),
        (0, {"word": "brill", "count": 1}),
        (1, make_headline_record("Alba wins", ["positive"], "Sports", ["left"])),
        (1, make_headline_record("\u00a0", [], "General", [])),
        (1, {"word": "alba", "count": 2}),
    ]
    expected_rows = [
        (batch_no, json.dumps(record, separators=",:", ensure_ascii=False))
        for batch_no, record in expected
    ]
    assert_rows_equal(output.read().select("batch_no", "payload"), expected_rows)
    assert output.sent == 3


def test_restart_loads_latest_model_and_preserves_existing_output(spark, tmp_path, run):
    models_dir = str(tmp_path / "models")
    output_dir = str(tmp_path / "output")
    versions.save_next_version(spark, fit_tiny_model(spark, old="wins"), models_dir)
    enrich.label_sentiment(
        spark,
        append_parquet_file(
            tmp_path / "topic", make_messages_table((1, make_timestamp(), "wins"))
        ),
        models_dir,
        output_dir,
        run,
    )
    delete_last_commits(tmp_path / "checkpoint")
    versions.save_next_version(spark, fit_tiny_model(spark, new="wins"), models_dir)
    topic = append_parquet_file(
        tmp_path / "topic",
        make_messages_table((2, make_timestamp(), "wins"), (3, make_timestamp(), " ")),
    )
    assert_rows_equal(
        enrich.label_sentiment(spark, topic, models_dir, output_dir, run),
        [(1, 1, "old"), (2, 2, "new"), (3, 2, None)],
    )


def test_replay_sends_each_text_once_in_bounded_batches(spark, tmp_path, run):
    corpus_df = make_dataframe(
        spark, "heading string, title string", zip(TEXTS, reversed(TEXTS))
    )
    write_csv(corpus_df, str(tmp_path / "corpus"), PIPE)
    replay.replay_corpus(
        spark, str(tmp_path / "corpus"), str(tmp_path / "topic"), run, batch_size=8
    )
    delete_last_commits(tmp_path / "checkpoint")
    topic = replay.replay_corpus(
        spark, str(tmp_path / "corpus"), str(tmp_path / "topic"), run, batch_size=8
    )
    assert topic.sent == 0
    assert_rows_equal(
        topic.read_as_text(), [("key", text) for text in set(TEXTS) if text]
    )
    assert all(
        len(pq.read_table(batch_dir)) <= 8
        for batch_dir in (tmp_path / "topic").glob("batch=*")
    )


def test_backfill_adds_to_live_totals_exactly_once(spark, tmp_path, run):
    live_topic = append_parquet_file(
        tmp_path / "topic", make_messages_table((1, make_timestamp(), "Alba wins"))
    )
    output_dir = str(tmp_path / "output")
    corpus_df = make_dataframe(
        spark,
        "heading string, title string",
        [("Alba wins", "Brill"), ("Alba loses", "Brill")],
    )
    write_csv(corpus_df, str(tmp_path / "corpus"))
    enrich.count_words(spark, live_topic, output_dir, run)
    for _ in range(2):
        enrich.backfill_words(
            spark, str(tmp_path / "corpus"), live_topic, output_dir, run, batch_size=1
        )
    append_parquet_file(
        tmp_path / "topic", make_messages_table((2, make_timestamp(), "Brill wins"))
    )
    published_df = enrich.count_words(spark, live_topic, output_dir, run).read()
    assert_rows_equal(
        records.get_final_counts(published_df), [("alba", 3), ("brill", 2)]
    )
    assert published_df.select("batch_no").distinct().count() == 5


def test_late_duplicate_merges_two_dedup_sessions(spark, tmp_path, run):
    def append_and_run(*rows: tuple):
        deduped_table = repeats.suppress_repeats(
            spark,
            append_parquet_file(tmp_path / "topic", make_messages_table(*rows)),
            str(tmp_path / "kept"),
            run,
        )
        return [
            message_id
            for (message_id,) in collect_sorted_rows(
                deduped_table.read().select("message_id")
            )
        ]

    spaced_messages = [
        (1, make_timestamp(), "a"),
        (2, make_timestamp(hours=48), "a"),
        (3, make_timestamp(hours=72, microseconds=1), "a"),
    ]
    assert append_and_run(*spaced_messages) == [1, 2, 3]
    assert append_and_run((4, make_timestamp(hours=24), "a")) == [1, 3]


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_retains_out_of_order_messages(spark, tmp_path, run, batches):
    messages = [
        (1, make_timestamp(days=27), "a"),
        (2, make_timestamp(days=400), "b"),
        (3, make_timestamp(days=28), "c"),
        (4, make_timestamp(days=1), "a"),
        (5, make_timestamp(days=28), "a"),
    ]
    for row_indices in np.array_split(np.arange(len(messages)), batches):
        repeats.suppress_repeats(
            spark,
            append_parquet_file(
                tmp_path / "topic", make_messages_table(*messages).take(row_indices)
            ),
            f"{tmp_path}/kept",
            run,
        )
    assert_rows_equal(
        repeats.deduplicated_messages_table(spark, f"{tmp_path}/kept")
        .read()
        .select("message_id"),
        [(1,), (2,), (3,), (4,)],
    )
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_echo_prints_only_first_rows_of_batch(spark, tmp_path, run, capsys):
    count_rows = [
        (n, 1, 0, make_timestamp(), json.dumps({"word": "echoed", "count": n}))
        for n in range(500)
    ]
    topic = append_parquet_file(
        tmp_path / "topic", make_arrow_table("processed_messages", count_rows)
    )
    assert (
        index.index_records(spark, topic, f"{tmp_path}/index", run, echo=True).count()
        == 500
    )
    stdout = capsys.readouterr().out
    assert (
        stdout.startswith("Batch 0")
        and stdout.count("|echoed|") == index.CONSOLE_PREVIEW_ROWS
    )


@pytest.mark.parametrize(("max_lateness", "mentions"), [(None, 2), ("2 days", 1)])
def test_window_drops_late_data_only_when_max_lateness_is_set(
    spark, tmp_path, run, max_lateness, mentions
):
    for batch in [
        make_messages_table(
            (1, make_timestamp(), "Alba"), (2, make_timestamp(days=9), "Brill")
        ),
        make_messages_table((3, make_timestamp(), "Alba")),
    ]:
        table = panels.keep_top_words(
            spark,
            append_parquet_file(tmp_path / "topic", batch),
            f"{tmp_path}/top",
            run,
            max_lateness,
        )
    assert_rows_equal(
        table.read().where("word = 'alba'").select("count"), [(mentions,)] * 4
    )


def test_frequent_word_counts_persist_across_retry_and_restart(spark, tmp_path, run):
    monitor.track_frequent_words(
        spark,
        append_parquet_file(
            tmp_path / "topic",
            make_messages_table((1, make_timestamp(), "Alba and Brill")),
        ),
        run,
    )
    delete_last_commits(tmp_path / "checkpoint")
    summary = monitor.track_frequent_words(
        spark,
        append_parquet_file(
            tmp_path / "topic", make_messages_table((2, make_timestamp(), "Alba"))
        ),
        run,
    )
    assert (summary.total, summary.counts) == (3, {"alba": 2, "brill": 1})


def test_run_retains_only_last_two_summaries(spark, tmp_path):
    for message_id in range(4):
        topic = append_parquet_file(
            tmp_path / "topic",
            make_messages_table((message_id, make_timestamp(), "Alba")),
        )
    assert monitor.track_frequent_words(
        spark, topic, StreamRunConfig(f"{tmp_path}/state", batch_limit=1)
    ).counts == {"alba": 4}
    assert len(list((tmp_path / "state" / "summaries").glob("after-*"))) == 2


def test_pickups_match_exactly_once_when_batch_fails_after_writing_history(
    spark, tmp_path, run
):
    def append_and_run(messages: list[tuple], post_hours: list[int]):
        topic = append_parquet_file(tmp_path / "topic", make_messages_table(*messages))
        post_rows = [
            (hour, make_timestamp(hours=hour), "news", "a.example/1", "Alba wins")
            for hour in post_hours
        ]
        posts_dir = append_parquet_file(
            tmp_path / "posts", make_arrow_table("forum_posts", post_rows)
        )
        return pickups.match_pickups(
            spark, topic, posts_dir, f"{tmp_path}/matches", run
        )

    assert_rows_equal(append_and_run([], []), [])
    append_and_run([(1, make_timestamp(hours=20), "Alba wins")], [21])
    last_batch_dir = max((tmp_path / "matches").glob("batch=*"))
    last_batch_dir.rename(last_batch_dir.with_name("_unfinished"))
    delete_last_commits(tmp_path / "checkpoint")
    matches_df = append_and_run(
        [(2, make_timestamp(hours=-3), "Alba wins")], [21, 44, 45]
    )
    assert_rows_equal(
        matches_df.select("item_id", "message_id"), [(21, 1), (21, 2), (44, 1)]
    )


def make_story_row(page_id: int, url_path: str, hour: int, html: str | None):
    return page_id, f"https://site.example/{url_path}", make_timestamp(hours=hour), html


def test_older_fetch_does_not_overwrite_newer_fetch(spark, tmp_path, run):
    def append_and_run(*rows: tuple):
        pages_dir = append_parquet_file(
            tmp_path / "pages", make_arrow_table("story_pages", rows)
        )
        return stories.keep_catalog(spark, pages_dir, str(tmp_path / "out"), run)

    dated_html = "<h1>New</h1><p class=date-display-single>6/30/2024</p><p class=page-tags><a>Tag</a>"
    append_and_run(
        make_story_row(1, "a", 5, dated_html), make_story_row(2, "b", 1, dated_html)
    )
    delete_last_commits(tmp_path / "checkpoint")
    second_batch = [
        make_story_row(3, "a", 4, "<h1>Old"),
        make_story_row(4, "a", 9, "<h1> </h1>"),
        make_story_row(5, "b", 1, "<h1>Tie"),
        make_story_row(6, "c", 1, None),
    ]
    assert_rows_equal(
        append_and_run(*second_batch).read().select("page_id", "title", "date", "tags"),
        [(1, "New", date(2024, 6, 30), ["Tag"]), (5, "Tie", None, [])],
    )


def test_scraping_resumes_without_duplicating_pages(spark, tmp_path, run):
    def append_and_run(*rows: tuple):
        pages_dir = append_parquet_file(
            tmp_path / "pages", make_arrow_table("story_pages", rows)
        )
        return stories.scrape_stories(spark, pages_dir, str(tmp_path / "out"), run)

    html = """<p class=page-tags><a>"Tax", \\ Jobs</a><a></a></p><p class=card><i class=news-title>A "quote", here"""
    append_and_run(make_story_row(1, "a", 0, html), make_story_row(2, "b", 0, None))
    delete_last_commits(tmp_path / "checkpoint")
    corpus_df = append_and_run(make_story_row(3, "a", 1, html)).select(
        "page_id", "tags", "heading"
    )
    assert_rows_equal(
        corpus_df,
        [(page_id, ['"Tax", \\ Jobs', None], 'A "quote", here') for page_id in (1, 3)],
    )
    (tmp_path / "out" / "left-by-a-failed-batch.csv").write_text("page_id\n9\n")
    (tmp_path / "backup.csv").write_text("page_id\n4\n")
    merged_df = read_csv_by_name(spark, [f"{tmp_path}/out", f"{tmp_path}/backup.csv"])
    assert_rows_equal(merged_df.select("page_id"), [("1",), ("3",), ("4",)])


def test_pipeline_stays_active_with_trigger_interval(
    spark, odd_tables, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", 2)
    responses_dir, posts_dir = (
        append_parquet_file(tmp_path / name, make_arrow_table(name, []))
        for name in FEEDS.values()
    )
    run = StreamRunConfig(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    try:
        index.feeds_to_index(
            spark, responses_dir, posts_dir, odd_tables, str(tmp_path), run
        )
        append_parquet_file(
            Path(posts_dir),
            make_arrow_table(
                "forum_posts",
                [(1, make_timestamp(), "news", "a.example/1", "Alba wins")],
            ),
        )
        assert len(spark.streams.active) == 3
        for query in spark.streams.active * 3:
            query.processAllAvailable()
    finally:
        for query in spark.streams.active:
            query.stop()
    indexed_df = index.read_index(spark, str(tmp_path / "index"))
    assert_rows_equal(
        indexed_df.select("source", "heading"), [("a.example", "Alba wins")]
    )


def test_starting_job_does_not_modify_session_config(spark, tmp_path, run):
    original_conf = spark.conf.getAll
    enrich.count_words(
        spark,
        append_parquet_file(tmp_path / "topic", make_messages_table()),
        str(tmp_path / "output"),
        run,
    )
    assert spark.conf.getAll == original_conf
