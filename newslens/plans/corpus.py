"""Queries for crawling, cleaning and analysing the bias-labelled corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newslens.jobs import corpus as corpus_jobs
from newslens.jobs import crawl
from newslens.operators import corpus, coverage, pages
from newslens.plans import inputs
from newslens.sources.tables import read_table, table_path
from newslens.sources.workspace import create_work_folder
from newslens.streaming import stories


def _read_corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_shards")


def listing_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the URLs to crawl for each story listing, from page 2 to the last page in its pagination."""
    return pages.listing_page_urls(
        read_table(spark, data_dir, "listing_pages", spread=True)
    )


def missed_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned listing pages with no story links in any fetch. Their stories are missing from the corpus."""
    return pages.missed_listing_pages(
        read_table(spark, data_dir, "listing_pages", spread=True)
    )


def collect_story_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the story links from all fetched listing pages and save them for the crawler."""
    return crawl.save_story_links(
        spark, table_path(data_dir, "listing_pages"), create_work_folder(spark, "links")
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed stories with no successful fetch, so an interrupted crawl can resume from them."""
    listings_path = table_path(data_dir, "listing_pages")
    stories_path = table_path(data_dir, "story_pages")
    return crawl.save_frontier(
        spark, listings_path, stories_path, create_work_folder(spark, "frontier")
    )


def scrape_story_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the corpus from the fetched story pages, one row per outlet card."""
    return stories.scrape_stories(
        spark,
        table_path(data_dir, "story_pages"),
        *inputs.create_temp_run(spark, "scrape"),
    )


def story_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all outlet cards from the fetched story pages, not just the three featured in each roundup."""
    return pages.story_cards(
        read_table(spark, data_dir, "story_pages", spread=True), max_cards=None
    )


def story_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, date and tags from each story page fetch, to detect edits between fetches."""
    return pages.extract_story_headers(
        read_table(spark, data_dir, "story_pages", spread=True)
    )


def story_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each story's title, date and tags into the catalog, using its latest fetch that has a title."""
    catalog = stories.keep_catalog(
        spark,
        table_path(data_dir, "story_pages"),
        *inputs.create_temp_run(spark, "catalog"),
    )
    return catalog.read().drop("fetched_at")


def corpus_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all backup shards into the corpus table and return the latest record per story and article."""
    table = corpus_jobs.load_shards(
        spark,
        table_path(data_dir, "corpus_shards"),
        create_work_folder(spark, "corpus"),
    )
    return table.read().drop("shard_id")


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as pipe-delimited CSV and read it back the way training does."""
    export_path = f"{create_work_folder(spark, 'export')}/corpus"
    return corpus_jobs.export_for_training(
        spark, table_path(data_dir, "corpus_shards"), export_path
    )


def drop_false_center_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the duplicates of left-rated cards that an early crawl mislabelled as center."""
    output_path = f"{create_work_folder(spark, 'repair')}/corpus"
    repaired_df = corpus_jobs.repair(
        spark, table_path(data_dir, "corpus_shards"), output_path
    )
    return repaired_df.select("row_id", "url", "heading", "bias_rating")


def headline_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct headings and story titles that a corpus replay or backfill would publish."""
    return corpus.get_distinct_headlines(_read_corpus_shards(spark, data_dir))


def corpus_shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning keeps and drops in each backup shard, with the drop reasons."""
    return corpus.audit_shards(_read_corpus_shards(spark, data_dir))


def parse_mixed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string in the shards with its parsed value and row count, to find unsupported formats."""
    return corpus.audit_dates(_read_corpus_shards(spark, data_dir))


def story_coverage_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the left, center and right outlets covering each story, and report which side, if any, is missing."""
    return coverage.compute_story_balance(_read_corpus_shards(spark, data_dir))


def tag_bias_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of article bias ratings for each topic tag."""
    return coverage.compute_tag_bias_distribution(_read_corpus_shards(spark, data_dir))


def outlet_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each outlet's bias ratings."""
    return coverage.build_rating_history(_read_corpus_shards(spark, data_dir))


def bias_marker_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most distinctive headline words for each bias rating."""
    return coverage.find_distinctive_words(_read_corpus_shards(spark, data_dir))


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each story to a thread: a connected component of stories that cite the same articles."""
    return coverage.story_threads(_read_corpus_shards(spark, data_dir))


def source_lean_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's lean from 1 (left) to 5 (right), estimated from shared headlines if it is unrated."""
    rated_leans_df = coverage.compute_publisher_leans(
        _read_corpus_shards(spark, data_dir)
    ).withColumn("lean", col("lean") + 3)
    return coverage.propagate_leans(
        inputs.read_headlines(spark, data_dir, spread=False), rated_leans_df
    )
