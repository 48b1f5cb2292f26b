"""Headline extraction from raw feed responses and forum posts, and data quality checks for the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    from_json,
    inline,
    lit,
    percentile_approx,
    posexplode,
    size,
    struct,
    transform,
    unix_seconds,
    when,
)

from newslens.functions.dates import parse_utc_instant
from newslens.functions.payloads import parse_json_object
from newslens.functions.urls import hostname

# Placeholder the feed uses in the title of a removed article.
REMOVED_PLACEHOLDER = "[Removed]"
DEFAULT_FORUM = "news"

_ARTICLE_SCHEMA = "struct<url: string, title: string, publishedAt: string>"


def parse_responses(
    responses: DataFrame, article_type: str = _ARTICLE_SCHEMA
) -> DataFrame:
    """Parse ``body`` into a ``page`` struct of ``status`` and ``articles``, or null if it is not a valid JSON object."""
    fields = {"status": "string", "articles": f"array<{article_type}>"}
    return responses.select("*", parse_json_object("body", fields).alias("page"))


def article_rejection_reason(article: Column) -> Column:
    """Return the reason an article fails validation, or null if it is valid."""
    return (
        when(article["title"].isNull(), "no_title")
        .when(article["url"].isNull(), "no_url")
        .when(article["title"].contains(REMOVED_PLACEHOLDER), "removed")
    )


def explode_articles(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per article, including invalid ones, with a one-based ``position``."""
    exploded = parse_responses(responses).select(
        "response_id", "fetched_at", posexplode("page.articles")
    )
    return exploded.select(
        "response_id",
        "fetched_at",
        (col("pos") + 1).alias("position"),
        "col.url",
        "col.title",
        parse_utc_instant("col.publishedAt").alias("published_at"),
    )


def filter_valid_articles(articles: DataFrame) -> DataFrame:
    """Keep articles that have a URL and a title and are not marked as removed."""
    return articles.where(article_rejection_reason(struct("url", "title")).isNull())


def extract_feed_headlines(responses: DataFrame) -> DataFrame:
    """Return ``source`` and ``text`` for every valid article, without deduplicating."""
    articles = filter_valid_articles(explode_articles(responses))
    return articles.select(hostname("url").alias("source"), col("title").alias("text"))


def extract_forum_headlines(posts: DataFrame, forum: str = DEFAULT_FORUM) -> DataFrame:
    """Return ``item_id``, ``source`` and ``text`` for posts in ``forum``, skipping empty items (null title)."""
    valid_posts = posts.where((col("forum") == forum) & col("title").isNotNull())
    return valid_posts.select(
        "item_id", hostname("url").alias("source"), col("title").alias("text")
    )


def merge_feeds(
    responses: DataFrame, posts: DataFrame, forum: str = DEFAULT_FORUM
) -> DataFrame:
    """Union the feed and forum headlines as ``source`` and ``text``, without deduplicating."""
    return extract_feed_headlines(responses).unionByName(
        extract_forum_headlines(posts, forum).drop("item_id")
    )


def get_rejected_records(responses: DataFrame) -> DataFrame:
    """Return the distinct rejected responses (``position`` 0) and articles, with their ``reason`` and ``raw`` JSON."""

    def build_result(position: Column, reason: Column, raw: Column) -> Column:
        return struct(
            position.alias("position"), reason.alias("reason"), raw.alias("raw")
        )

    page = col("page")
    page_error = (
        when(page.isNull(), "unreadable")
        .when(page["status"] == "error", "error")
        .otherwise("no_list")
    )
    article_results = transform(
        page["articles"],
        lambda raw, index: build_result(
            index + 1, article_rejection_reason(from_json(raw, _ARTICLE_SCHEMA)), raw
        ),
    )
    results = coalesce(
        article_results, array(build_result(lit(0), page_error, col("body")))
    )
    validated = parse_responses(responses, article_type="string").select(
        "response_id", inline(results)
    )
    return validated.where(col("reason").isNotNull()).distinct()


def audit_polls(responses: DataFrame) -> DataFrame:
    """Count total and failed responses, total and valid articles, and first-seen headlines per poll."""
    articles = coalesce("page.articles", array())
    valid_articles = F.filter(
        articles, lambda article: article_rejection_reason(article).isNull()
    )
    response_stats = struct(
        "fetched_at",
        "response_id",
        "poll_id",
        (~col("page.status").eqNullSafe("ok")).alias("failed"),
        size(articles).alias("articles"),
        size(valid_articles).alias("valid"),
    )
    headlines = transform(
        valid_articles,
        lambda article: struct(hostname(article["url"]), article["title"]),
    )
    occurrences = parse_responses(responses).select(
        "response_id",
        response_stats.alias("response"),
        explode_outer(headlines).alias("headline"),
    )
    # Grouping sets yield one row per response and the earliest response per headline in a single parse and shuffle.
    first_occurrences = occurrences.groupingSets(
        [["response_id"], ["headline"]], "response_id", "headline"
    ).agg(F.min("response").alias("response"))
    is_response = col("response_id").isNotNull()
    return first_occurrences.groupBy("response.poll_id").agg(
        count_if(is_response).alias("responses"),
        count_if(is_response & col("response.failed")).alias("failed"),
        F.sum(when(is_response, col("response.articles"))).alias("articles"),
        F.sum(when(is_response, col("response.valid"))).alias("valid"),
        count("headline").alias("fresh"),
    )


def compute_delay_percentiles(articles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate percentiles of the delay from publication to first fetch, in seconds, per source.

    Uses a mergeable quantile sketch with a relative rank error of at most ``1 / accuracy``.
    """
    dated = articles.where(col("published_at").isNotNull())
    first_fetches = dated.groupBy("url", "published_at").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    delay = unix_seconds("fetched_at") - unix_seconds("published_at")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    per_source = first_fetches.groupBy(hostname("url").alias("source")).agg(
        count("*").alias("articles"),
        percentile_approx(delay, list(quantiles.values()), accuracy).alias("delays"),
    )
    return per_source.select(
        "source",
        "articles",
        *[col("delays")[i].alias(name) for i, name in enumerate(quantiles)],
    )
