"""Queries over the processed topic for the dashboard panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from newslens.operators import coverage, dashboard, search
from newslens.plans import inputs
from newslens.sources.tables import read_table, table_path
from newslens.streaming import panels

SAVED_SEARCHES = ("budget plan", "vaccine study", "playoff deal")


def label_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of headlines by source, by bias rating, by sentiment and by category."""
    return dashboard.label_breakdown(inputs.read_labelled_headlines(spark, data_dir))


def label_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count headlines and distinct sources over a cube of category, bias rating and sentiment."""
    return dashboard.label_drilldown(inputs.read_labelled_headlines(spark, data_dir))


def source_bias_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's headline count per bias rating, mean lean and most frequent rating."""
    return dashboard.source_bias_profile(
        inputs.read_labelled_headlines(spark, data_dir)
    )


def predicted_vs_rated_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each publisher's predicted lean with its editor-rated lean, to identify model errors."""
    rated_leans_df = coverage.compute_publisher_leans(
        read_table(spark, data_dir, "corpus_shards")
    )
    return dashboard.compare_predicted_and_rated_leans(
        inputs.read_labelled_headlines(spark, data_dir), rated_leans_df
    )


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's net sentiment per day and over the trailing week."""
    return dashboard.daily_sentiment(inputs.read_labelled_headlines(spark, data_dir))


def daily_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's daily label drift against the preceding week, as an early signal for retraining."""
    return dashboard.daily_label_drift(inputs.read_labelled_headlines(spark, data_dir))


def top_sources_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten publishers with the most distinct headlines in each category."""
    return dashboard.top_sources_per_category(
        inputs.read_labelled_headlines(spark, data_dir)
    )


def entity_tone_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of left-rated and right-rated headlines that mention the same entity."""
    return dashboard.entity_tone_by_side(
        inputs.read_labelled_headlines(spark, data_dir)
    )


def headline_search(
    spark: SparkSession,
    data_dir: str,
    queries: Sequence[str] = SAVED_SEARCHES,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` matching headlines for each keyword query."""
    return search.search(inputs.read_labelled_headlines(spark, data_dir), queries, k)


def latest_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest total per run and word from the log of cumulative counts."""
    return dashboard.latest_word_counts(inputs.read_word_count_log(spark, data_dir))


def daily_word_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mentions per word, accounting for batch retries and counter resets."""
    return dashboard.daily_word_increments(inputs.read_word_count_log(spark, data_dir))


def stream_word_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming counts into a table with one total per entity word across all runs."""
    topic_path = table_path(data_dir, "processed_messages")
    return panels.keep_word_totals(
        spark, topic_path, *inputs.create_temp_run(spark, "totals")
    ).read()


def stream_hourly_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming counts of total, positive and negative headlines per hour, category and bias rating."""
    topic_path = table_path(data_dir, "processed_messages")
    return panels.keep_hourly_counts(
        spark, topic_path, *inputs.create_temp_run(spark, "hourly")
    ).read()
