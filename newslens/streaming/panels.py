"""Incrementally updated tables for the live dashboard.

Late data is always counted by default, so the windowed jobs keep state for every window. Setting ``max_lateness``,
e.g. ``"7 days"``, adds a watermark after which a window is finalized and its state is evicted.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, window

from newslens.functions.text import entity_words
from newslens.operators.headlines import aggregate_activity_spans, merge_sessions
from newslens.operators.ranking import latest_per_key, top_k_per_group
from newslens.operators.records import decode_counts, decode_headlines
from newslens.operators.skew import touched_by
from newslens.sources.batches import Batch
from newslens.sources.upserts import UpsertTable
from newslens.streaming.enrich import stream_headlines
from newslens.streaming.index import stream_processed
from newslens.streaming.runner import StreamRunConfig

TOP_WORDS_WINDOW = "24 hours"
TOP_WORDS_SLIDE = "6 hours"
TOP_WORDS = 10
SESSION_GAP = timedelta(minutes=30)

_HOURLY_SCHEMA = "hour_start timestamp, category string, bias_rating string, headlines bigint, positive bigint, negative bigint"
_MAX_COUNT_SCHEMA = "word string, run_id bigint, count bigint, written_at timestamp"


def _with_optional_watermark(
    df: DataFrame, event_time_col: str, max_lateness: str | None
) -> DataFrame:
    return df.withWatermark(event_time_col, max_lateness) if max_lateness else df


def hourly_counts_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of hourly counts by category and rating. Counts only increase, so the maximum is the latest."""
    merge = partial(
        latest_per_key,
        keys=["hour_start", "category", "bias_rating"],
        order=["headlines"],
    )
    return UpsertTable(spark, path, _HOURLY_SCHEMA, merge)


def keep_hourly_counts(
    spark: SparkSession,
    topic: str,
    output: str,
    run: StreamRunConfig,
    max_lateness: str | None = None,
) -> UpsertTable:
    """Maintain hourly counts of the processed topic's headlines by category, bias rating and sentiment."""
    headlines_df = _with_optional_watermark(
        decode_headlines(stream_processed(spark, topic, run)),
        "written_at",
        max_lateness,
    )
    counts_df = headlines_df.groupBy(
        window("written_at", "1 hour"), "category", "bias_rating"
    ).agg(
        count("*").alias("headlines"),
        *[
            count_if(col("sentiment") == sentiment).alias(sentiment)
            for sentiment in ("positive", "negative")
        ],
    )
    table = hourly_counts_table(spark, output)
    run.to_batches(
        counts_df.withColumn("hour_start", col("window.start")).drop("window"),
        table.upsert,
        mode="update",
    )
    return table


def top_words_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of top-k words per window.

    Counts only increase, so a window's new top k come from its previous top k and the words just updated. The
    table therefore only needs to store the top k.
    """

    def merge_top_words(df: DataFrame) -> DataFrame:
        counts_df = df.groupBy("window_start", "word").agg(
            F.max("count").alias("count")
        )
        return top_k_per_group(
            counts_df, ["window_start"], [desc("count"), "word"], TOP_WORDS
        )

    return UpsertTable(
        spark,
        path,
        "window_start timestamp, rank int, word string, count bigint",
        merge_top_words,
    )


def keep_top_words(
    spark: SparkSession,
    topic: str,
    output: str,
    run: StreamRunConfig,
    max_lateness: str | None = None,
) -> UpsertTable:
    """Maintain the headline topic's top entity words over 24-hour windows that slide every six hours."""
    counts_df = (
        _with_optional_watermark(
            stream_headlines(spark, topic, run), "sent_at", max_lateness
        )
        .select("sent_at", explode(entity_words("text")).alias("word"))
        .groupBy(window("sent_at", TOP_WORDS_WINDOW, TOP_WORDS_SLIDE), "word")
        .count()
        .select(col("window.start").alias("window_start"), "word", "count")
    )
    table = top_words_table(spark, output)
    run.to_batches(counts_df, table.upsert, mode="update")
    return table


def word_totals_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of each entity word's ``total`` across all runs."""
    merge = partial(
        latest_per_key, keys=["word"], order=["runs", "total", "updated_at"]
    )
    return UpsertTable(
        spark,
        f"{path}/totals",
        "word string, total bigint, runs bigint, updated_at timestamp",
        merge,
    )


def keep_word_totals(
    spark: SparkSession, topic: str, output: str, run: StreamRunConfig
) -> UpsertTable:
    """Maintain a total per entity word in the processed topic, summing across runs whose counts were reset.

    A second table stores the maximum count per word and run, which duplicate and late records cannot decrease. Each
    micro-batch merges only that table's rows for the words in the batch.
    """

    def merge_max_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("word", "run_id").agg(
            *[F.max(name).alias(name) for name in ("count", "written_at")]
        )

    max_counts = UpsertTable(
        spark, f"{output}/runs", _MAX_COUNT_SCHEMA, merge_max_counts
    )
    totals = word_totals_table(spark, output)

    def upsert_totals(batch_df: DataFrame, batch: Batch) -> bool:
        max_counts.upsert(batch_df, batch)
        updated_words = max_counts.read(
            partial(touched_by, batch=max_counts.read_load(batch), keys=["word"])
        ).groupBy("word")
        totals_df = updated_words.agg(
            F.sum("count").alias("total"),
            count("*").alias("runs"),
            F.max("written_at").alias("updated_at"),
        )
        return totals.upsert(totals_df, batch)

    run.to_batches(decode_counts(stream_processed(spark, topic, run)), upsert_totals)
    return totals


def sessions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of sessions per source. Sessions are merged when a late message closes the gap between them."""
    schema = "source string, started_at timestamp, ended_at timestamp, messages bigint"
    return UpsertTable(spark, path, schema, partial(merge_sessions, gap=SESSION_GAP))


def keep_sessions(
    spark: SparkSession, topic: str, output: str, run: StreamRunConfig
) -> UpsertTable:
    """Sessionize each publisher's activity on the headline topic. The streaming query itself is stateless."""
    table = sessions_table(spark, output)
    messages_df = stream_headlines(spark, topic, run, spread=False).select(
        "source", "sent_at"
    )
    run.to_batches(
        messages_df,
        lambda df, batch: table.upsert(
            aggregate_activity_spans(df, SESSION_GAP), batch
        ),
    )
    return table
