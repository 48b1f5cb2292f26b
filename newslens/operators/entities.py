"""Counts, trends and co-occurrence metrics for entities extracted from the ``text`` column."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    unix_date,
    when,
)

from newslens.functions.dates import utc_day
from newslens.functions.text import Extractor, entities, entity_words
from newslens.operators.graphs import group_pagerank
from newslens.operators.headlines import distinct_texts
from newslens.operators.ranking import top_k, top_k_per_group
from newslens.operators.skew import salted_join
from newslens.session import shuffle_partitions
from newslens.sources.workspace import materialize

# Entity sets larger than this are split into blocks to spread pair counting across tasks.
BLOCK_SIZE = 128
# A task holds both the partial and final aggregates of its cell, so keep a cell well under half a partition.
CELLS_PER_PARTITION = 3
# Allocate one cell per this many pairs, even if the session has few shuffle partitions.
PAIRS_PER_CELL = 1_000_000


def count_entity_words(
    headlines: DataFrame, extract: Extractor = entities
) -> DataFrame:
    """Count the words within entities, returning ``word`` and ``count``. Streaming input yields running totals."""
    return (
        headlines.select(explode(entity_words("text", extract)).alias("word"))
        .groupBy("word")
        .count()
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent words with their ``rank``."""
    return top_k(counts, [desc("count"), "word"], k).select("rank", "word", "count")


def find_trending_entities(
    headlines: DataFrame, k: int = 10, days: int = 7
) -> DataFrame:
    """Return the top ``k`` entities per day by ``lift``.

    Lift is the smoothed ratio of the day's mentions to the daily mean over the preceding ``days`` days.
    """
    daily = (
        headlines.select(
            utc_day("sent_at").alias("day"), explode(entities("text")).alias("entity")
        )
        .groupBy("day", "entity")
        .agg(count("*").alias("mentions"))
    )
    lookback_window = (
        Window.partitionBy("entity").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    with_prior = daily.withColumn(
        "prior", coalesce(F.sum("mentions").over(lookback_window), lit(0))
    )
    with_lift = with_prior.withColumn(
        "lift", days * (col("mentions") + 1) / (col("prior") + days)
    )
    ranked = top_k_per_group(with_lift, ["day"], [desc("lift"), "entity"], k)
    return ranked.select("day", "rank", "entity", "mentions", "prior", "lift")


def count_entity_sets(headlines: DataFrame) -> DataFrame:
    """Count distinct texts (``weight``) per sorted entity set (``members``)."""
    members = sort_array(entities("text")).alias("members")
    return distinct_texts(headlines).groupBy(members).agg(count("*").alias("weight"))


def compute_centrality(headlines: DataFrame) -> DataFrame:
    """Compute each entity's weighted degree (``strength``) and PageRank ``score`` in the co-occurrence graph."""
    return group_pagerank(count_entity_sets(headlines)).withColumnRenamed(
        "member", "entity"
    )


def compute_cooccurrence(headlines: DataFrame, min_support: int = 2) -> DataFrame:
    """Return entity pairs that co-occur in at least ``min_support`` distinct texts, with their ``lift``.

    Pairs are generated only within a text's entity set, once per distinct set, so neither frequent entities
    nor duplicate headlines multiply the work.
    """
    entity_sets = materialize(
        count_entity_sets(headlines).withColumn("set_id", monotonically_increasing_id())
    )
    frequent_entities = materialize(
        entity_sets.select(explode("members").alias("entity"), "weight")
        .groupBy("entity")
        .agg(F.sum("weight").alias("texts"))
        .where(col("texts") >= min_support)
    )
    pairs = _count_pairs(entity_sets, frequent_entities).where(
        col("together") >= min_support
    )
    for suffix in "ab":
        # Materialize the pairs because a salted join scans its input twice, first to detect hot keys.
        pairs = salted_join(
            materialize(pairs),
            frequent_entities.toDF(f"entity_{suffix}", f"texts_{suffix}"),
            [f"entity_{suffix}"],
        )
    total_texts = entity_sets.agg(F.sum("weight")).scalar()
    lift = col("together") / col("texts_a") * total_texts / col("texts_b")
    return pairs.select("entity_a", "entity_b", "together", lift.alias("lift"))


def _count_pairs(entity_sets: DataFrame, frequent_entities: DataFrame) -> DataFrame:
    """Count the texts in which ``entity_a`` and ``entity_b`` co-occur, as ``together``.

    When it reduces shuffle volume, pairs from large sets are counted without being shuffled. Entities are hashed
    into bands, and each cell (all pairs between two bands) is counted by one task, which needs only each large
    set's members in those bands. Pairs from small sets are pre-aggregated, so a hot pair reaches its cell as one row.
    """
    size = F.size("members")
    large_sets = entity_sets.where(size > BLOCK_SIZE)
    small_set_tiles = entity_sets.where(size.between(2, BLOCK_SIZE)).selectExpr(
        "0 AS row", "0 AS column", "members AS left", "members AS right", "weight"
    )
    num_bands = _choose_band_count(entity_sets)
    if num_bands is None:
        tiles = _build_tiles(
            large_sets, frequent_entities, floor(col("place") / BLOCK_SIZE)
        )
        return _sum_pair_weights(
            tiles.repartition(
                shuffle_partitions(entity_sets.sparkSession), "left", "right"
            ).unionByName(small_set_tiles)
        )

    def hash_to_band(entity_col: str) -> Column:
        return pmod(F.hash(entity_col), num_bands)

    preaggregated = _sum_pair_weights(small_set_tiles).select(
        least(hash_to_band("entity_a"), hash_to_band("entity_b")).alias("row"),
        greatest(hash_to_band("entity_a"), hash_to_band("entity_b")).alias("column"),
        array("entity_a").alias("left"),
        array("entity_b").alias("right"),
        col("together").alias("weight"),
    )
    # Since row <= column, the cells form an upper triangular matrix, indexed in column-major order.
    cell_id = (col("column") * (col("column") + 1) / 2 + col("row")).cast("int")
    tiles = (
        _build_tiles(large_sets, frequent_entities, hash_to_band("entity"))
        .unionByName(preaggregated)
        .withColumn("cell", cell_id)
    )
    return _sum_pair_weights(
        tiles.repartitionById(num_bands * (num_bands + 1) // 2, "cell"), "cell"
    ).drop("cell")


def _choose_band_count(entity_sets: DataFrame) -> int | None:
    """Return a band count that keeps cells small, or None if banding would not shuffle fewer entity names.

    Banding shuffles each member of a large set once per band instead of once per pair, but shuffles the pairs
    from small sets twice.
    """
    size = F.size("members").cast("bigint")
    num_pairs = size * (size - 1) / 2
    is_large = size > BLOCK_SIZE
    totals = entity_sets.agg(
        F.sum(when(~is_large, num_pairs)),
        F.sum(when(is_large, num_pairs)),
        F.sum(when(is_large, size)),
    )
    small_set_pairs, large_set_pairs, large_set_members = (
        total or 0 for total in totals.first()
    )
    min_cells = CELLS_PER_PARTITION * shuffle_partitions(entity_sets.sparkSession)
    num_bands = round(
        math.sqrt(
            2 * max(min_cells, (small_set_pairs + large_set_pairs) / PAIRS_PER_CELL)
        )
    )
    return (
        num_bands
        if num_bands * large_set_members + 2 * small_set_pairs < 2 * large_set_pairs
        else None
    )


def _build_tiles(
    entity_sets: DataFrame, frequent_entities: DataFrame, block_id: Column
) -> DataFrame:
    """Split each set into blocks and self-join them into tiles, so each entity pair falls in exactly one tile.

    A tile holds blocks ``left`` and ``right``, indexed by ``row`` and ``column``. ``block_id`` derives a member's
    block from its position in the set (``place``) or from the ``entity`` itself. Entities below the minimum
    support are filtered out first.
    """
    mentions = entity_sets.select(
        "set_id", "weight", posexplode("members").alias("place", "entity")
    )
    blocks = (
        salted_join(
            mentions.withColumn("block", block_id).drop("place"),
            frequent_entities,
            ["entity"],
            "left_semi",
        )
        .repartition(shuffle_partitions(entity_sets.sparkSession), "set_id")
        .groupBy("set_id", "weight", "block")
        .agg(sort_array(collect_list("entity")))
    )
    left = blocks.toDF("set_id", "weight", "row", "left")
    right = blocks.drop("weight").toDF("set_id", "column", "right")
    return left.join(right, "set_id").where(col("row") <= col("column")).drop("set_id")


def _sum_pair_weights(tiles: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum tile weights per entity pair. No shuffle is needed if ``tiles`` is already partitioned by ``extra_keys``."""
    return (
        tiles.select(
            *extra_keys,
            "row",
            "column",
            explode("left").alias("one"),
            "right",
            "weight",
        )
        .select(
            *extra_keys,
            "row",
            "column",
            "one",
            explode("right").alias("other"),
            "weight",
        )
        .where((col("row") < col("column")) | (col("one") < col("other")))
        .groupBy(
            *extra_keys,
            least("one", "other").alias("entity_a"),
            greatest("one", "other").alias("entity_b"),
        )
        .agg(F.sum("weight").alias("together"))
    )
