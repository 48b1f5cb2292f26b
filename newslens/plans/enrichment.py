"""Queries for labelling the headline stream and indexing the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from newslens.jobs import history
from newslens.jobs.training import train_classifier, train_encoder_classifiers
from newslens.models.labelling import label_headlines, load_classifiers
from newslens.operators import records
from newslens.operators.datasets import train_test_split
from newslens.operators.entities import count_entity_words
from newslens.plans import inputs
from newslens.session import run_concurrently
from newslens.sources.tables import table_path
from newslens.sources.topics import ProcessedTopic
from newslens.sources.workspace import create_work_folder
from newslens.streaming import enrich, index


def enrich_news_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three models, run the enrichment job, and return the labelled headlines and final word counts."""
    examples_by_task = {
        "sentiment": train_test_split(
            inputs.examples(spark, data_dir, "sentiment"), ["example_id"]
        ),
        "category": inputs.examples(spark, data_dir, "category"),
        "bias": train_test_split(inputs.examples(spark, data_dir, "bias"), ["row_id"]),
    }
    models_dir = create_work_folder(spark, "models")
    run_concurrently(
        spark,
        [
            partial(train_classifier, df, f"{models_dir}/{task}")
            for task, df in examples_by_task.items()
        ],
    )

    topic = enrich.enrich(
        spark,
        table_path(data_dir, "news_messages"),
        models_dir,
        *inputs.create_temp_run(spark, "enrich"),
    )
    return _read_final_state(topic)


def enrich_stream_with_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job with an NER tagger, encoder-based sentiment and bias, and a neural category model."""
    tagger_path = table_path(data_dir, "supplied_tagger")
    networks_path = table_path(data_dir, "supplied_networks")
    topic_path = table_path(data_dir, "news_messages")
    models_dir = create_work_folder(spark, "models")
    train_encoder_classifiers(spark, data_dir, networks_path, models_dir)
    return _read_final_state(
        enrich.enrich(
            spark,
            topic_path,
            models_dir,
            *inputs.create_temp_run(spark, "enrich"),
            tagger_path,
            networks_path,
        )
    )


def _read_final_state(topic: ProcessedTopic) -> DataFrame:
    labelled_df = records.decode_records(topic.read()).where(
        col("kind") == records.HEADLINE
    )
    totals_df = records.get_final_counts(topic.read()).withColumn(
        "kind", lit(records.COUNT)
    )
    return labelled_df.select("kind", *records.RECORD_FIELDS).unionByName(
        totals_df, allowMissingColumns=True
    )


def label_stream_with_supplied_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message with the pretrained models and return its labels and published JSON ``value``."""
    topic = enrich.label(
        spark,
        table_path(data_dir, "news_messages"),
        data_dir,
        *inputs.create_temp_run(spark, "label"),
    )
    return records.with_parsed_record(topic.read()).select(
        "message_id",
        "record.sentiment",
        "record.category",
        "record.bias_rating",
        col("payload").alias("value"),
    )


def multiplex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enrichment job's JSON output for the full history in one batch, to backfill a processed topic."""
    headlines_df = inputs.read_headlines(spark, data_dir)
    labelled_df = label_headlines(headlines_df, load_classifiers(spark, data_dir))
    return records.encode_records(labelled_df, count_entity_words(headlines_df)).toDF(
        "value"
    )


def index_processed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the processed topic as one typed record per message, flagging messages that cannot be decoded."""
    index_df = index.index_records(
        spark,
        table_path(data_dir, "processed_messages"),
        *inputs.create_temp_run(spark, "index"),
    )
    return index_df.select(
        "message_id", "written_at", "kind", *records.RECORD_FIELDS, "raw"
    )


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate processed messages from retried batches and keep one count per word, run and day."""
    output_path = f"{create_work_folder(spark, 'compact')}/index"
    return history.compact_index(
        spark, table_path(data_dir, "processed_messages"), output_path
    )


def feeds_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline from both feeds to the index, and count indexed headlines by source and labels."""
    responses_path = table_path(data_dir, "feed_responses")
    posts_path = table_path(data_dir, "forum_posts")
    index_df = index.feeds_to_index(
        spark,
        responses_path,
        posts_path,
        data_dir,
        *inputs.create_temp_run(spark, "chain"),
    )
    grouped = records.select_headline_records(index_df).groupBy(
        "source", "category", "sentiment", "bias_rating"
    )
    return grouped.agg(count("*").alias("headlines"))
