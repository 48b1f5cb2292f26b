"""Jobs that build a training corpus from the crawl's backup files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, percentile_approx, size, xxhash64

from newslens.functions.columns import is_non_empty
from newslens.operators import corpus as operators
from newslens.sources import storage
from newslens.sources.corpus_files import read_corpus, read_shards
from newslens.sources.text_files import PIPE, read_csv, read_csv_by_name, write_csv
from newslens.sources.upserts import UpsertTable
from newslens.sources.workspace import save_table


def merge_and_clean(
    spark: SparkSession,
    shards: list[str],
    output: str,
    cutoff: date = operators.DEFAULT_CUTOFF,
) -> DataFrame:
    """Union CSV backup files by column name into ``output/merged``, then write ``output/clean`` as CSV.

    The merged corpus is stored as Parquet because multi-line CSV is not splittable and should be parsed only once.
    """
    merged = save_table(read_csv_by_name(spark, shards), f"{output}/merged")
    cleaned = operators.clean_corpus(merged, cutoff)
    write_csv(cleaned, f"{output}/clean")
    return read_csv(spark, f"{output}/clean", cleaned.schema)


def export_for_training(spark: SparkSession, corpus: str, output: str) -> DataFrame:
    """Export a corpus as pipe-delimited CSV for training and replay, then read it back and return it."""
    df = read_corpus(spark, corpus, spread=True).drop(*operators.SAVED_INDEX_COLUMNS)
    write_csv(df, output, PIPE)
    return read_csv(spark, output, df.schema, PIPE)


def repair(spark: SparkSession, shards: str, output: str) -> DataFrame:
    """Write the backup rows to a table, dropping duplicates of left-rated cards that were mislabelled as center."""
    return save_table(
        operators.drop_mislabelled_center_rows(read_shards(spark, shards)), output
    )


def articles_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the corpus table, which holds one current row per story and article."""
    return UpsertTable(
        spark, f"{path}/articles", operators.ARTICLE_SCHEMA, operators.current_articles
    )


def load_shards(
    spark: SparkSession, shards: str, output: str, loads: int = 3
) -> UpsertTable:
    """Upsert backup rows into the corpus table in ``loads`` batches of roughly equal size.

    Rows without a title or url are quarantined in ``output/set_aside``. Each load id is derived from the batch's
    shard range and row id checksum, so a rerun skips completed loads.
    """
    shards_df = read_shards(spark, shards)
    table = articles_table(spark, output)
    bounds = shards_df.agg(
        percentile_approx("shard_id", [i / loads for i in range(1, loads + 1)])
    ).first()[0]
    batch_index = size(
        F.filter(lit(bounds or [0]), lambda bound: bound < col("shard_id"))
    )
    shard_ranges = shards_df.groupBy(batch_index).agg(
        F.min("shard_id"), F.max("shard_id"), bit_xor(xxhash64("row_id"))
    )
    for _, min_shard, max_shard, checksum in sorted(shard_ranges.collect()):
        batch_df = shards_df.where(col("shard_id").between(min_shard, max_shard))
        load_id = f"{min_shard}-{max_shard}-{checksum % 2**64:x}"
        invalid_df = batch_df.where(~is_non_empty("title", "url"))
        storage.write_once(
            spark, f"{output}/set_aside/load={load_id}", invalid_df.write.parquet
        )
        table.upsert(operators.select_article_versions(batch_df), load_id)
    return table
