"""Queries for extracting and analysing named entities in headlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from newslens.functions import text
from newslens.jobs import language
from newslens.operators import entities, records
from newslens.plans import inputs
from newslens.sources.tables import table_path
from newslens.sources.workspace import materialize, create_work_folder
from newslens.streaming import enrich, monitor, panels
from newslens.streaming.replay import DEFAULT_BATCH_SIZE

MIN_WORD_FREQUENCY = 0.002


def headline_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's entities, defined as its distinct sequences of capitalised words."""
    return inputs.read_headlines(spark, data_dir).select(
        "message_id", text.entities("text").alias("entities")
    )


def tagged_named_entities(
    spark: SparkSession, data_dir: str, tagger: str | None = None
) -> DataFrame:
    """Extract each message's people, places and organizations with an NER tagger, by default from ``data_dir``."""
    topic_path = table_path(data_dir, "news_messages")
    output_path = f"{create_work_folder(spark, 'tagger')}/entities"
    return language.tag_headlines(
        spark,
        topic_path,
        tagger or table_path(data_dir, "supplied_tagger"),
        output_path,
    )


def entity_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entity word in the stored headlines, for reconciliation with the running totals."""
    return entities.count_entity_words(inputs.read_headlines(spark, data_dir))


def top_entity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent entity words in the stored headlines."""
    return entities.top_words(entity_word_count(spark, data_dir))


def trending_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's top ten entities by growth in mentions relative to the preceding week."""
    return entities.find_trending_entities(inputs.read_headlines(spark, data_dir))


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity pairs that co-occur in at least two distinct headlines, with their frequency relative to chance."""
    return entities.compute_cooccurrence(
        inputs.read_headlines(spark, data_dir, spread=False)
    )


def entity_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank in the co-occurrence graph."""
    return entities.compute_centrality(
        inputs.read_headlines(spark, data_dir, spread=False)
    )


def running_entity_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count and return the latest published total for each entity word."""
    topic = enrich.count_words(
        spark,
        table_path(data_dir, "news_messages"),
        *inputs.create_temp_run(spark, "words"),
    )
    return records.get_final_counts(topic.read())


def tagged_entity_word_counts(
    spark: SparkSession, data_dir: str, tagger: str | None = None
) -> DataFrame:
    """Run the streaming word count on entities found by an NER tagger, by default the one in ``data_dir``."""
    topic_path = table_path(data_dir, "news_messages")
    tagger = tagger or table_path(data_dir, "supplied_tagger")
    return records.get_final_counts(
        enrich.count_words(
            spark, topic_path, *inputs.create_temp_run(spark, "words"), tagger
        ).read()
    )


def backfill_corpus_word_counts(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Backfill the corpus into the live word counts and return each word's total and backfilled count."""
    live_path = table_path(data_dir, "news_messages")
    corpus_path = table_path(data_dir, "corpus_shards")
    output_path, run_config = inputs.create_temp_run(spark, "backfill")
    live_counts_df = materialize(
        records.get_final_counts(
            enrich.count_words(spark, live_path, output_path, run_config).read()
        )
    )
    topic = enrich.backfill_words(
        spark, corpus_path, live_path, output_path, run_config, batch_size
    )
    joined_df = records.get_final_counts(topic.read()).join(
        live_counts_df.toDF("word", "live"), "word", "left"
    )
    return joined_df.select(
        "word", "count", (col("count") - coalesce("live", lit(0))).alias("backfilled")
    )


def stream_sliding_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entity words per 24-hour window, sliding every six hours."""
    return panels.keep_top_words(
        spark,
        table_path(data_dir, "news_messages"),
        *inputs.create_temp_run(spark, "top"),
    ).read()


def approx_top_entity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stream's heavy hitters (about 0.2% or more of all entity words) using fixed memory."""
    _, run_config = inputs.create_temp_run(spark, "frequent")
    sketch = monitor.track_frequent_words(
        spark, table_path(data_dir, "news_messages"), run_config
    )
    return sketch.frequent(spark, MIN_WORD_FREQUENCY)
