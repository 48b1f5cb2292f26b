"""Enrichment jobs that consume the headline topic to label headlines and count entity words.

Entities are sequences of capitalised words, unless a job is given the path of a trained ``tagger``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from newslens.functions.payloads import count_json, headline_json
from newslens.functions.text import Extractor, entities, is_blank
from newslens.models.labelling import label_headlines, load_classifiers
from newslens.models.perceptron import PerceptronTagger
from newslens.models.tagger import tagged_entities
from newslens.models.versions import load_latest
from newslens.operators.corpus import get_distinct_headlines
from newslens.operators.entities import count_entity_words
from newslens.operators.headlines import decode_messages
from newslens.operators.records import encode_records
from newslens.sources.corpus_files import read_corpus
from newslens.sources.topics import HeadlineTopic, ProcessedTopic
from newslens.streaming.replay import DEFAULT_BATCH_SIZE, Backlog
from newslens.streaming.runner import StreamRunConfig


def stream_headlines(
    spark: SparkSession, topic: str, run: StreamRunConfig, spread: bool = True
) -> DataFrame:
    """Stream the headline topic, decoded into ``message_id``, ``sent_at``, ``source`` and ``text``."""
    return decode_messages(HeadlineTopic(spark, topic).stream(run.batch_limit, spread))


def enrich(
    spark: SparkSession,
    topic: str,
    models: str,
    output: str,
    run: StreamRunConfig,
    tagger: str | None = None,
    networks: str | None = None,
) -> ProcessedTopic:
    """Run the main job: publish each headline with its three labels, along with updated word totals.

    Labelling is stateless; the only state is one count per word. If a table of pretrained ``networks`` is given, its
    classifier predicts the category, and headings it fails on get the fallback category.
    """
    headlines_df = stream_headlines(spark, topic, run)
    labelled_df = label_headlines(
        headlines_df, load_classifiers(spark, models, networks)
    )
    return _publish(
        encode_records(
            labelled_df,
            count_entity_words(headlines_df, _build_extractor(spark, tagger)),
        ),
        output,
        run,
    )


def label(
    spark: SparkSession, topic: str, models: str, output: str, run: StreamRunConfig
) -> ProcessedTopic:
    """Publish each headline with its three labels, preserving the input ``message_id``."""
    labelled_df = label_headlines(
        stream_headlines(spark, topic, run), load_classifiers(spark, models)
    )
    return _publish(
        labelled_df.select("message_id", headline_json().alias("payload")), output, run
    )


def count_words(
    spark: SparkSession,
    topic: str,
    output: str,
    run: StreamRunConfig,
    tagger: str | None = None,
) -> ProcessedTopic:
    """Maintain running totals of entity words and publish those updated in each micro-batch."""
    return _count_words(
        topic, Backlog(spark, f"{run.checkpoint}/backlog"), output, run, tagger
    )


def backfill_words(
    spark: SparkSession,
    corpus: str,
    topic: str,
    output: str,
    run: StreamRunConfig,
    batch_size: int = DEFAULT_BATCH_SIZE,
    name: str = "corpus",
    tagger: str | None = None,
) -> ProcessedTopic:
    """Resume a stopped word count and backfill it with a stored corpus's headings and titles.

    The backfill is idempotent across restarts: a corpus is ingested once per ``name``.
    """
    backlog = Backlog(spark, f"{run.checkpoint}/backlog", batch_size)
    backlog.add(get_distinct_headlines(read_corpus(spark, corpus)), name)
    return _count_words(topic, backlog, output, run, tagger)


def label_sentiment(
    spark: SparkSession, topic: str, models: str, output: str, run: StreamRunConfig
) -> DataFrame:
    """Append each message's predicted sentiment and the model version to a table.

    The latest version in ``models`` is loaded at startup. The model is not checkpointed, so to deploy a retrained
    one, save it as the next version and restart the job.
    """
    version, model = load_latest(spark, models)
    labelled_df = model.with_prediction(stream_headlines(spark, topic, run)).select(
        "message_id",
        lit(version).alias("model_version"),
        when(~is_blank("text"), col("prediction")).alias("sentiment"),
    )
    run.to_sink(labelled_df, "parquet", path=output)
    return spark.read.schema(labelled_df.schema).parquet(output)


def _count_words(
    topic: str, backlog: Backlog, output: str, run: StreamRunConfig, tagger: str | None
) -> ProcessedTopic:
    """Run the word count. The backlog is read even when empty, as a checkpointed query cannot add sources later."""
    texts_df = (
        stream_headlines(backlog.spark, topic, run)
        .select("text")
        .union(backlog.stream())
    )
    counts_df = count_entity_words(texts_df, _build_extractor(backlog.spark, tagger))
    return _publish(counts_df.select(count_json().alias("payload")), output, run)


def _build_extractor(spark: SparkSession, tagger: str | None) -> Extractor:
    if tagger is None:
        return entities
    tagger_model = PerceptronTagger.load(spark, tagger)
    return partial(tagged_entities, load_tagger=lambda: tagger_model)


def _publish(
    records_df: DataFrame, location: str, run: StreamRunConfig
) -> ProcessedTopic:
    topic = ProcessedTopic(records_df.sparkSession, location)
    topic.create()
    run.to_batches(records_df, topic.publish, mode="update")
    return topic
