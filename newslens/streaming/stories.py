"""Streaming jobs that process fetched story pages as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json

from newslens.operators.pages import story_cards, extract_story_headers
from newslens.operators.ranking import latest_per_key
from newslens.sources.tables import SCHEMAS, stream_parquet
from newslens.sources.text_files import CSV_WRITE_OPTIONS, read_csv
from newslens.sources.upserts import UpsertTable
from newslens.streaming.runner import StreamRunConfig


def _read_pages_stream(
    spark: SparkSession, pages: str, run: StreamRunConfig
) -> DataFrame:
    return stream_parquet(
        spark, pages, SCHEMAS["story_pages"], run.batch_limit, spread=True
    )


def scrape_stories(
    spark: SparkSession,
    pages: str,
    output: str,
    run: StreamRunConfig,
    card_class: str = "card",
) -> DataFrame:
    """Append one CSV row per outlet card of each fetched story page, with the tags as a JSON array."""
    cards_df = story_cards(
        _read_pages_stream(spark, pages, run), card_class
    ).withColumn("tags", to_json("tags"))
    run.to_sink(cards_df, "csv", path=output, header="true", **CSV_WRITE_OPTIONS)
    return read_csv(spark, output, cards_df.schema).withColumn(
        "tags", from_json("tags", "array<string>")
    )


def get_catalog_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the catalog table, which holds the most recently fetched record for each story URL."""
    schema = "url string, page_id bigint, fetched_at timestamp, title string, date date, tags array<string>"
    return UpsertTable(
        spark,
        path,
        schema,
        partial(latest_per_key, keys=["url"], order=["fetched_at", "page_id"]),
    )


def keep_catalog(
    spark: SparkSession, pages: str, output: str, run: StreamRunConfig
) -> UpsertTable:
    """Upsert each story's latest title, date and tags. Pages without a title, such as error pages, are skipped."""
    table = get_catalog_table(spark, output)
    run.to_batches(
        extract_story_headers(_read_pages_stream(spark, pages, run)).dropna(
            subset="title"
        ),
        table.upsert,
    )
    return table
