"""Cleaning, repairing and auditing the bias-labelled article corpus."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from newslens.functions.columns import (
    empty_as_null,
    with_pushdown_barrier,
    is_non_empty,
)
from newslens.functions.dates import parse_mixed_date
from newslens.operators.ranking import latest_per_key
from newslens.operators.skew import salted_join

DEFAULT_CUTOFF = date(2024, 7, 1)

# Possible column names for a leftover row index in a backup file.
SAVED_INDEX_COLUMNS = ("saved_index", "Unnamed: 0")

ARTICLE_SCHEMA = (
    "title string, url string, row_id bigint, heading string, source string, text string, bias_rating string, "
    "first_shard_id bigint, shard_id bigint"
)


def filter_before_date(corpus: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Parse the ``date`` column and keep rows strictly before the cutoff. Rows with unparseable dates are dropped."""
    return corpus.withColumn(
        "date", with_pushdown_barrier(parse_mixed_date("date"))
    ).where(col("date") < cutoff)


def clean_corpus(corpus: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Keep rows with a heading and a date before the cutoff, drop index columns and convert empty strings to null."""
    corpus = corpus.drop(*SAVED_INDEX_COLUMNS)
    null_if_empty = {
        name: empty_as_null(f"`{name}`")
        for name, dtype in corpus.dtypes
        if dtype == "string"
    }
    return filter_before_date(
        corpus.where(is_non_empty("heading")).withColumns(null_if_empty), cutoff
    )


def get_distinct_headlines(corpus: DataFrame) -> DataFrame:
    """Return the distinct non-empty headings and story titles as ``text``, in a single scan."""
    return (
        corpus.select(explode(array("heading", "title")).alias("text"))
        .where(is_non_empty("text"))
        .distinct()
    )


def drop_mislabelled_center_rows(shards: DataFrame) -> DataFrame:
    """Drop ``center`` rows that duplicate a ``left`` article card, which an early crawl recorded by mistake.

    The join key is a SHA-256 digest of the card's fields, so only the ``center`` rows are shuffled in full.
    """
    rating = col("bias_rating")
    card_hash = sha2(
        to_json(struct("url", "date_text", "title", "heading", "source", "text")), 256
    )
    left_hashes_df = (
        shards.where(rating == "left").select(card_hash.alias("card")).distinct()
    )
    center_df = shards.where(rating == "center").withColumn("card", card_hash)
    valid_center_df = salted_join(
        center_df, left_hashes_df, ["card"], "left_anti"
    ).drop("card")
    return shards.where(~rating.eqNullSafe("center")).unionByName(valid_center_df)


def select_article_versions(shards: DataFrame) -> DataFrame:
    """Select the ``ARTICLE_SCHEMA`` columns from rows with a non-empty ``title`` and ``url``."""
    valid_df = shards.where(is_non_empty("title", "url")).withColumn(
        "first_shard_id", col("shard_id")
    )
    return valid_df.select(StructType.fromDDL(ARTICLE_SCHEMA).names)


def current_articles(versions: DataFrame) -> DataFrame:
    """Return the latest version of each article, with the ID of the first shard in which it appeared."""
    return latest_per_key(
        versions,
        ["title", "url"],
        ["shard_id", "row_id"],
        first_shard_id=F.min("first_shard_id"),
    )


def audit_dates(shards: DataFrame) -> DataFrame:
    """Return each distinct ``date_text`` with its ``articles`` count and parsed ``date`` (null if unparseable)."""
    counts_df = shards.groupBy("date_text").agg(count("*").alias("articles"))
    return counts_df.withColumn("date", parse_mixed_date("date_text"))


def audit_shards(shards: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Count, per shard, rows kept by cleaning, rows dropped by reason, and rows whose URL is in an earlier shard."""
    parsed_date = col("day")
    statuses = ("no_heading", "bad_date", "after_cutoff", "kept")
    status = (
        when(~is_non_empty("heading"), "no_heading")
        .when(parsed_date.isNull(), "bad_date")
        .when(parsed_date >= cutoff, "after_cutoff")
        .otherwise("kept")
    )
    status_df = shards.withColumn("day", parse_mixed_date("date_text")).withColumn(
        "fate", status
    )
    counts_df = status_df.groupBy("shard_id").agg(
        count("*").alias("total_rows"),
        *[count_if(col("fate") == name).alias(name) for name in statuses],
        count_if(is_non_empty("url")).alias("linked"),
    )
    # A row is new exactly when it is in its URL's first shard, so aggregating avoids a row-level join on URL.
    new_counts_df = (
        shards.where(is_non_empty("url"))
        .groupBy("url", "shard_id")
        .count()
        .groupBy("url")
        .agg(
            F.min("shard_id").alias("shard_id"),
            min_by("count", "shard_id").alias("new"),
        )
        .groupBy("shard_id")
        .agg(F.sum("new").alias("new"))
    )
    seen_before = (col("linked") - coalesce("new", lit(0))).alias("seen_before")
    return counts_df.join(new_counts_df, "shard_id", "left").select(
        "shard_id", "total_rows", *statuses, seen_before
    )
