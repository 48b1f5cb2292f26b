"""Dashboard aggregations over ``records.select_headline_records`` and ``records.select_count_records``.

Each panel aggregates the records first, so window functions run only over the aggregated days or labels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    grouping,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from newslens.functions.dates import utc_day
from newslens.functions.ratings import (
    BIAS_SCORES,
    bias_score,
    bias_side,
    sentiment_score,
)
from newslens.functions.text import entities
from newslens.functions.urls import is_publisher
from newslens.operators.ranking import latest_per_key, top_k_per_group

LABELS = ("category", "bias_rating", "sentiment")
DAYS_PER_WEEK = 7


def label_breakdown(
    headlines: DataFrame, dimensions: tuple[str, ...] = ("source", *LABELS)
) -> DataFrame:
    """Return the headline count and share per dimension value. Missing values are grouped under null."""
    counts = (
        headlines.unpivot([], list(dimensions), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(count("*").alias("headlines"))
    )
    # Deriving the total from the counts lets Spark reuse their shuffle instead of scanning the records twice.
    total = counts.agg(F.sum("headlines") / len(dimensions)).scalar()
    return counts.withColumn("share", col("headlines") / total)


def label_drilldown(headlines: DataFrame) -> DataFrame:
    """Count headlines and distinct sources over a cube of the three labels, including all subtotals."""
    per_source = headlines.groupBy(*LABELS, "source").count()
    grouped_by = concat_ws(",", *[when(grouping(name) == 0, name) for name in LABELS])
    cube = per_source.cube(*LABELS).agg(
        grouped_by.alias("grouped_by"),
        F.sum("count").alias("headlines"),
        count_distinct("source").alias("sources"),
    )
    return cube.select("grouped_by", *LABELS, "headlines", "sources")


def source_bias_profile(headlines: DataFrame) -> DataFrame:
    """Return each source's headline count per bias rating, mean ``lean`` and most frequent rating."""
    rating = col("bias_rating")
    count_cols = {name: f"n_{name.replace(' ', '_')}" for name in BIAS_SCORES}
    rated = headlines.where(col("source").isNotNull() & rating.isin(*BIAS_SCORES))
    profile = rated.groupBy("source").agg(
        *[
            count_if(rating == name).alias(column)
            for name, column in count_cols.items()
        ],
        avg(bias_score(rating)).alias("lean"),
    )
    sort_keys = [
        struct((-col(column)).alias("n"), lit(name).alias("name"))
        for name, column in count_cols.items()
    ]
    return profile.withColumn("main_rating", least(*sort_keys)["name"])


def compare_predicted_and_rated_leans(
    headlines: DataFrame, rated_leans: DataFrame
) -> DataFrame:
    """Compare each publisher's mean predicted lean with its rated lean from ``coverage.compute_publisher_leans``.

    ``gap`` is the predicted lean minus the rated lean.
    """
    predicted = (
        headlines.where(col("bias_rating").isin(*BIAS_SCORES))
        .groupBy("source")
        .agg(
            count("*").alias("headlines"),
            avg(bias_score("bias_rating")).alias("predicted_lean"),
        )
    )
    joined = predicted.join(
        rated_leans.withColumnRenamed("lean", "rated_lean"), "source"
    )
    return joined.withColumn("gap", col("predicted_lean") - col("rated_lean"))


def daily_sentiment(headlines: DataFrame) -> DataFrame:
    """Return the daily (``net``) and rolling 7-day (``net_week``) mean sentiment score per category."""
    daily = (
        headlines.where(col("category").isNotNull() & col("has_sentiment"))
        .groupBy("category", utc_day("written_at").alias("day"))
        .agg(
            count("*").alias("headlines"),
            F.sum(sentiment_score("sentiment")).alias("tone"),
        )
    )
    week_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return daily.select(
        "category",
        "day",
        "headlines",
        (col("tone") / col("headlines")).alias("net"),
        (F.sum("tone").over(week_window) / F.sum("headlines").over(week_window)).alias(
            "net_week"
        ),
    )


def daily_label_drift(headlines: DataFrame) -> DataFrame:
    """Return the total variation distance from the preceding week's label distribution, per dimension and day."""
    daily = (
        headlines.select(utc_day("written_at").alias("day"), *LABELS)
        .unpivot("day", list(LABELS), "dimension", "label")
        .where(col("label").isNotNull())
        .groupBy("dimension", "day", "label")
        .count()
    )
    # Explode each count over the following week so that labels missing on a later day are still compared.
    age = col("age")
    label_counts = (
        daily.withColumn("age", explode(sequence(lit(0), lit(DAYS_PER_WEEK))))
        .groupBy("dimension", date_add("day", age).alias("day"), "label")
        .agg(
            F.sum(when(age == 0, col("count")).otherwise(0)).alias("now"),
            F.sum(when(age > 0, col("count")).otherwise(0)).alias("before"),
        )
    )
    day_window = Window.partitionBy("dimension", "day")
    share_diff = F.abs(
        col("now") / col("headlines") - col("before") / col("prior_headlines")
    )
    return (
        label_counts.withColumns(
            {
                "headlines": F.sum("now").over(day_window),
                "prior_headlines": F.sum("before").over(day_window),
            }
        )
        .where((col("headlines") > 0) & (col("prior_headlines") > 0))
        .groupBy("dimension", "day", "headlines", "prior_headlines")
        .agg(least(F.sum(share_diff) / 2, lit(1.0)).alias("drift"))
    )


def top_sources_per_category(headlines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` publishers per category by distinct heading count."""
    deduplicated = (
        headlines.select("category", "source", "heading")
        .dropna()
        .where(is_publisher("source"))
        .distinct()
    )
    counts = deduplicated.groupBy("category", "source").agg(
        count("*").alias("headlines")
    )
    ranked = top_k_per_group(counts, ["category"], [desc("headlines"), "source"], k)
    return ranked.select("category", "rank", "source", "headlines")


def entity_tone_by_side(headlines: DataFrame) -> DataFrame:
    """Return headline count and mean sentiment per side, and the sentiment ``gap``, for entities both sides mention."""

    def sentiment_for_side(side: str) -> Column:
        return when(col("side") == side, col("tone"))

    mentions = (
        headlines.withColumns(
            {"side": bias_side("bias_rating"), "tone": sentiment_score("sentiment")}
        )
        .where(col("has_sentiment") & col("side").isin("left", "right"))
        .select("side", "tone", explode(entities("heading")).alias("entity"))
    )
    entity_stats = mentions.groupBy("entity").agg(
        count(sentiment_for_side("left")).alias("left_headlines"),
        count(sentiment_for_side("right")).alias("right_headlines"),
        avg(sentiment_for_side("left")).alias("left_tone"),
        avg(sentiment_for_side("right")).alias("right_tone"),
    )
    return entity_stats.withColumn("gap", col("left_tone") - col("right_tone")).where(
        col("gap").isNotNull()
    )


def latest_word_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count per run and word. Logged counts are cumulative, so summing them would overcount."""
    updates = counts.select("run_id", "word", "batch_no", "count")
    return latest_per_key(updates, ["run_id", "word"], ["batch_no", "count"])


def daily_word_increments(counts: DataFrame) -> DataFrame:
    """Convert cumulative word counts to daily increments (``mentions``), summed across runs."""
    daily_max = counts.groupBy(
        "run_id", "word", utc_day("written_at").alias("day")
    ).agg(F.max("count").alias("peak"))
    word_window = Window.partitionBy("run_id", "word").orderBy("day")
    running_max = F.max("peak").over(
        word_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_max = coalesce(
        F.max("peak").over(word_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    increments = daily_max.select(
        "word", "day", (running_max - previous_max).alias("rise")
    )
    return increments.groupBy("word", "day").agg(F.sum("rise").alias("mentions"))
