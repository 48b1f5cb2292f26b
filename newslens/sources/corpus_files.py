"""Readers for the article corpus, stored as a Parquet table of backup shards or as CSV."""

from pyspark.sql import DataFrame, SparkSession

from newslens.sources.tables import SCHEMAS, read_parquet
from newslens.sources.text_files import read_csv_by_name

# The columns of a corpus file, in order.
CORPUS_COLUMNS = (
    "url",
    "date",
    "title",
    "tags",
    "heading",
    "source",
    "text",
    "bias_rating",
)


def read_shards(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read a Parquet table containing the rows of the crawl's backup shards."""
    return read_parquet(spark, path, SCHEMAS["corpus_shards"], spread)


def read_corpus(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read a corpus with unparsed dates from a shard table if ``path`` ends in ``.parquet``, otherwise from CSV."""
    if path.rstrip("/").endswith(".parquet"):
        return (
            read_shards(spark, path, spread)
            .withColumnRenamed("date_text", "date")
            .select("row_id", *CORPUS_COLUMNS)
        )
    return read_csv_by_name(spark, [path])
