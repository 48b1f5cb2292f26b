"""Batch jobs that run the operators on Parquet inputs and outputs. No job overwrites an existing output path."""

from pyspark.sql import SparkSession

from newslens.llm import (
    bpe,
    exact_search,
    language,
    packing,
    pii,
    quality,
    simhash,
    token_files,
)
from newslens.llm.extraction import extract_main_text, infer_wrappers
from newslens.llm.permutation_index import PermutationIndex
from newslens.llm.tokenizer import TokenizerFile
from newslens.sources.workspace import save_table


def extract(spark: SparkSession, pages: str, output: str) -> None:
    """Write each host's wrappers to ``output/wrappers`` and each page's main text to ``output/texts``."""
    df = spark.read.parquet(pages)
    extract_main_text(
        df, save_table(infer_wrappers(df), f"{output}/wrappers")
    ).write.parquet(f"{output}/texts")


def identify_languages(
    spark: SparkSession, docs: str, examples: str, output: str
) -> None:
    """Write each document's predicted language, using the ``url`` and ``html`` columns as extra signals if present."""
    docs_df = spark.read.parquet(docs)
    model = language.TextModel.train(spark.read.parquet(examples))
    url = "url" if "url" in docs_df.columns else None
    declared = language.declared_language("html") if "html" in docs_df.columns else None
    language.identify_languages(
        docs_df, model, url=url, declared=declared
    ).write.parquet(output)


def train_quality(
    spark: SparkSession,
    docs: str,
    labels: str,
    model: str,
    max_examples: int = quality.MAX_EXAMPLES,
) -> None:
    """Fit the quality model on a sample of the labelled documents, and save it."""
    docs_df = spark.read.parquet(docs)
    labels_df = spark.read.parquet(labels)
    quality.QualityModel.train(docs_df, labels_df, max_examples=max_examples).save(
        spark, model
    )


def filter_quality(
    spark: SparkSession,
    docs: str,
    model: str,
    output: str,
    threshold: float = quality.THRESHOLD,
) -> None:
    """Write the documents that a saved quality model accepts."""
    quality.QualityModel.load(spark, model).keep_good(
        spark.read.parquet(docs), threshold
    ).write.parquet(output)


def deduplicate(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> None:
    """Write one document from each group of near-duplicates."""
    simhash.drop_near_duplicates(
        spark.read.parquet(docs), shingle_words, max_distance
    ).write.parquet(output)


def redact(spark: SparkSession, docs: str, output: str) -> None:
    """Write the documents with PII replaced by placeholders."""
    spark.read.parquet(docs).withColumn("text", pii.redact("text")).write.parquet(
        output
    )


def encode(spark: SparkSession, docs: str, tokenizer: str, output: str) -> None:
    """Write each document's BPE token ids."""
    ids = bpe.encode("text", TokenizerFile(spark, tokenizer))
    spark.read.parquet(docs).select("doc_id", ids.alias("ids")).write.parquet(output)


def write_tokens(
    spark: SparkSession, docs: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Tokenise the documents into entropy-coded token files."""
    encoder = TokenizerFile(spark, tokenizer)
    token_files.write_token_files(
        spark.read.parquet(docs),
        output,
        encoder.vocabulary_size,
        encoder.encode("text", end_id),
    )


def pack(
    spark: SparkSession,
    tokens: str,
    output: str,
    window: int = packing.WINDOW,
    pad_id: int = 0,
    short_sequences: bool = False,
) -> None:
    """Read documents from token files and pack them into padded training sequences."""
    pieces_df = packing.chunk_documents(
        token_files.read_token_files(spark, tokens), window=window
    )
    packed_df = packing.pack_pieces(pieces_df, window, short_sequences=short_sequences)
    packing.assemble_sequences(
        packed_df, window, pad_id, short_sequences
    ).write.parquet(output)


def index_vectors(spark: SparkSession, vectors: str, index: str) -> None:
    """Build and save a permutation index."""
    PermutationIndex.build(spark.read.parquet(vectors)).save(index)


def search_index(
    spark: SparkSession, index: str, queries: str, output: str, results: int = 20
) -> None:
    """Search a saved index and write each query's approximate nearest neighbours."""
    PermutationIndex.load(spark, index).search(
        spark.read.parquet(queries), results
    ).write.parquet(output)


def search_exactly(
    spark: SparkSession, vectors: str, queries: str, output: str, results: int = 5
) -> None:
    """Write each query's top-k inner products, computed exactly on vectors quantised to multiples of 1/256."""
    vectors_df, queries_df = (
        exact_search.quantise(spark.read.parquet(path)) for path in (vectors, queries)
    )
    exact_search.top_k_inner_products(vectors_df, queries_df, results).write.parquet(
        output
    )
