"""Jobs that build the URL lists for the crawl. A separate crawler fetches the pages."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from newslens.operators import pages
from newslens.sources.tables import SCHEMAS, read_parquet
from newslens.sources.text_files import read_link_list, write_link_list
from newslens.sources.workspace import save_table


def _read_listing_links(spark: SparkSession, listings: str) -> DataFrame:
    return pages.extract_story_links(
        read_parquet(spark, listings, SCHEMAS["listing_pages"], spread=True)
    )


def _checksum(links: DataFrame) -> Row:
    """Compute an order-independent checksum of the links without shuffling them."""
    return links.agg(count("*"), F.sum(xxhash64("url").cast("decimal(20)"))).first()


def save_story_links(spark: SparkSession, listings: str, output: str) -> DataFrame:
    """Extract story links from fetched listing pages into ``output/table`` and ``output/list`` (one URL per line)."""
    links = save_table(
        _read_listing_links(spark, listings).drop("fetched_at"), f"{output}/table"
    )
    write_link_list(links, f"{output}/list")
    if _checksum(read_link_list(spark, f"{output}/list")) != _checksum(links):
        raise OSError(
            f"the list in {output}/list does not hold the links that were written to it"
        )
    return links


def save_frontier(
    spark: SparkSession, listings: str, stories: str, output: str
) -> DataFrame:
    """Write the stories still to be fetched to ``output/table`` and ``output/list`` (one URL per line)."""
    fetched = read_parquet(spark, stories, SCHEMAS["story_pages"])
    frontier = save_table(
        pages.crawl_frontier(_read_listing_links(spark, listings), fetched),
        f"{output}/table",
    )
    write_link_list(frontier, f"{output}/list")
    return frontier
