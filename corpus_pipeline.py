"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the table directory. All stages but the last return the
``documents`` schema. ``packing.assemble_sequences`` converts the last stage's rows into padded sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from newslens.llm.language import identify_languages, filter_by_language
from newslens.llm.packing import pack_pieces
from newslens.llm.pii import redact
from newslens.llm.queries import (
    document_pieces,
    read_table,
    train_language_model,
    train_quality_model,
)
from newslens.llm.simhash import drop_near_duplicates
from newslens.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a classifier trained on the quality labels in ``sf_dir``."""
    return train_quality_model(docs, sf_dir).keep_good(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently in one of the corpus's languages, such as those without letters."""
    return filter_by_language(
        docs, identify_languages(docs, train_language_model(docs), url="source")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance of at most 3), keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``."""
    return docs.withColumn("text", redact("text")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk of token ids a position in a sequence of at most 4,096 tokens."""
    return pack_pieces(document_pieces(docs), short_sequences=True)


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the ``documents`` table, materialising each result in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spread=True)
    return docs
