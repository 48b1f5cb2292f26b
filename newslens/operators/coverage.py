"""Story, topic and outlet coverage metrics computed from the bias-rated corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    mode,
    monotonically_increasing_id,
    trunc,
    when,
)

from newslens.functions.columns import with_pushdown_barrier, is_non_empty
from newslens.functions.dates import parse_mixed_date
from newslens.functions.ratings import BIAS_SCORES, bias_score, bias_side
from newslens.functions.text import parse_tags, words
from newslens.functions.urls import hostname, is_publisher
from newslens.operators.graphs import connected_components, propagate_means
from newslens.operators.ranking import top_k_per_group
from newslens.operators.skew import salted_join
from newslens.sources.workspace import materialize


def compute_story_balance(corpus: DataFrame) -> DataFrame:
    """Count distinct outlets per story and side.

    If only one of left and right covers a story, ``blind_spot`` is the missing side; otherwise it is ``none``.
    """
    outlet_sides = corpus.where(is_non_empty("title", "source")).select(
        "title", bias_side("bias_rating").alias("side"), "source"
    )
    counts = [
        count_if(col("side") == side).alias(f"{side}_outlets")
        for side in ("left", "center", "right")
    ]
    has_left = col("left_outlets") > 0
    has_right = col("right_outlets") > 0
    blind_spot = (
        when(has_right & ~has_left, "left")
        .when(has_left & ~has_right, "right")
        .otherwise("none")
    )
    return (
        outlet_sides.dropna()
        .distinct()
        .groupBy("title")
        .agg(*counts)
        .withColumn("blind_spot", blind_spot)
    )


def compute_tag_bias_distribution(corpus: DataFrame) -> DataFrame:
    """Count distinct articles per topic tag and bias rating, with each rating's share of the tag total."""
    rated = corpus.where(is_non_empty("url", "bias_rating"))
    tagged = rated.select(
        explode(parse_tags("tags")).alias("tag"), "bias_rating", "url"
    ).distinct()
    counts = tagged.groupBy("tag", "bias_rating").agg(count("*").alias("articles"))
    return counts.withColumn(
        "share", col("articles") / F.sum("articles").over(Window.partitionBy("tag"))
    )


def build_rating_history(shards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each outlet's most frequent monthly bias rating."""
    monthly = (
        shards.where(is_non_empty("source", "bias_rating"))
        .select(
            "source",
            "bias_rating",
            with_pushdown_barrier(trunc(parse_mixed_date("date_text"), "month")).alias(
                "month"
            ),
        )
        .dropna()
        .groupBy("source", "month")
        .agg(
            mode("bias_rating", deterministic=True).alias("bias_rating"),
            count("*").alias("articles"),
        )
    )
    source_window = Window.partitionBy("source").orderBy("month")
    periods = (
        monthly.withColumn(
            "changed",
            ~col("bias_rating").eqNullSafe(lag("bias_rating").over(source_window)),
        )
        .withColumn(
            "valid_from", F.max(when(col("changed"), col("month"))).over(source_window)
        )
        .groupBy("source", "valid_from", "bias_rating")
        .agg(F.sum("articles").alias("articles"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("source").orderBy("valid_from")
    )
    return periods.select(
        "source", "valid_from", valid_to.alias("valid_to"), "bias_rating", "articles"
    )


def find_distinctive_words(corpus: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` words per bias rating by lift.

    Lift is the word's smoothed document frequency in the rating's headings relative to all other headings.
    """
    rated_headings = (
        corpus.where(is_non_empty("heading", "bias_rating"))
        .select("heading", "bias_rating")
        .distinct()
    )
    counts = (
        rated_headings.select(
            "bias_rating", explode(array_distinct(words("heading"))).alias("word")
        )
        .groupBy("bias_rating", "word")
        .agg(count("*").alias("inside"))
        .withColumn(
            "outside", F.sum("inside").over(Window.partitionBy("word")) - col("inside")
        )
    )
    # Lift is proportional to the odds within a rating. Rank by the odds, since a single division preserves exact ties.
    odds = (col("inside") + 1) / (col("outside") + 1)
    ranked = top_k_per_group(counts, ["bias_rating"], [odds.desc(), "word"], k)
    rating_sizes = rated_headings.groupBy("bias_rating").agg(count("*").alias("size"))
    lift = (
        odds
        * (rating_sizes.agg(F.sum("size")).scalar() - col("size") + 2)
        / (col("size") + 2)
    )
    with_lift = ranked.join(rating_sizes, "bias_rating").withColumn("lift", lift)
    return with_lift.select("bias_rating", "rank", "word", "inside", "outside", "lift")


def story_threads(shards: DataFrame) -> DataFrame:
    """Assign each story to a thread, a connected component of stories that cite the same articles.

    ``thread_id`` is the minimum ``row_id`` in the thread.
    """
    # Nodes are citations. Linking each to the first citation of its story and of its article gives the same
    # components as linking stories pairwise, with only two edges per citation.
    citations = materialize(
        shards.where(is_non_empty("title"))
        .groupBy("title", "url")
        .agg(F.min("row_id").alias("node"))
    )
    stories = citations.groupBy("title").agg(F.min("node").alias("story"))
    url_citations = citations.where(is_non_empty("url"))
    articles = url_citations.groupBy("url").agg(
        F.min("node").alias("article"), count("*").alias("stories")
    )
    shared_citations = materialize(
        salted_join(url_citations, articles.where(col("stories") > 1), ["url"])
    )
    edges = salted_join(shared_citations, stories, ["title"]).select("story", "article")
    threads = materialize(
        stories.join(
            connected_components(edges).withColumnRenamed("node", "story"),
            "story",
            "left",
        ).select("title", coalesce("component", "story").alias("thread_id"))
    )
    thread_sizes = threads.groupBy("thread_id").agg(count("*").alias("stories"))
    return salted_join(threads, thread_sizes, ["thread_id"]).select(
        "title", "thread_id", "stories"
    )


def compute_publisher_leans(corpus: DataFrame) -> DataFrame:
    """Return the rated article count and mean ``lean``, from -2 (left) to 2 (right), per publisher hostname."""
    by_source = corpus.where(col("bias_rating").isin(*BIAS_SCORES)).groupBy(
        hostname("url").alias("source")
    )
    leans = by_source.agg(
        count("*").alias("articles"), avg(bias_score("bias_rating")).alias("lean")
    )
    return leans.where(is_publisher("source"))


def propagate_leans(
    headlines: DataFrame, leans: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate the lean of unrated publishers by propagating known ``leans`` through shared headlines.

    Returns ``source``, ``rated`` and ``lean`` for every publisher that shares a headline with another.
    """
    publisher_headlines = headlines.where(
        is_publisher("source") & col("text").isNotNull()
    )
    publisher_texts = materialize(
        publisher_headlines.select(col("source").alias("node"), "text").distinct()
    )
    shared_texts = publisher_texts.groupBy("text").count().where(col("count") > 1)
    # Replace the text with a surrogate key to avoid shuffling long headlines in every iteration.
    text_ids = materialize(
        shared_texts.select("text", monotonically_increasing_id().alias("item"))
    )
    edges = materialize(salted_join(publisher_texts, text_ids, ["text"]).drop("text"))
    known_leans = leans.select(col("source").alias("node"), col("lean").alias("value"))
    estimates = propagate_means(edges, known_leans, num_iterations).withColumnRenamed(
        "value", "estimate"
    )
    publishers = (
        edges.select("node")
        .distinct()
        .join(known_leans, "node", "left")
        .join(estimates, "node", "left")
    )
    return publishers.select(
        col("node").alias("source"),
        col("value").isNotNull().alias("rated"),
        coalesce("value", "estimate").alias("lean"),
    )
