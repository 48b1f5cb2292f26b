"""Queries that run the operators with production settings on a directory of tables. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from newslens.llm import (
    bpe,
    exact_search,
    extraction,
    language,
    packing,
    pii,
    quality,
    simhash,
    token_files,
)
from newslens.llm.permutation_index import PermutationIndex
from newslens.llm.tokenizer import TokenizerFile, tokenizer_path
from newslens.sources.tables import read_parquet, table_path
from newslens.sources.workspace import create_work_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
TOKENIZER = "word_bpe_49k.json"
# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 1
SEQUENCE_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``. Text tables are repartitioned if the scan would leave cores idle."""
    return read_parquet(
        spark,
        table_path(data_dir, name),
        SCHEMAS[name],
        spread=name in ("documents", "pages"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the smallest id in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 3.
    """
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise ``docs`` and chunk those that exceed the sequence length of 4,096 tokens."""
    token_ids = TokenizerFile(docs.sparkSession, tokenizer_path(TOKENIZER)).encode(
        "text", end_id=SEQUENCE_END_ID
    )
    return packing.chunk_documents(docs, token_ids)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each chunk's source, checksum and position.

    The sequence length is 4,096 tokens or a smaller power of two.
    """
    chunks = document_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(chunks, short_sequences=True, keep_ids=False)


def token_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each document's position, size and checksum."""
    tokenizer = TokenizerFile(spark, tokenizer_path(TOKENIZER))
    path = f"{create_work_folder(spark, 'token-files')}/corpus"
    token_ids = tokenizer.encode("text", end_id=FILE_END_ID)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer.vocabulary_size,
        token_ids,
    )
    return token_files.audit_token_files(spark, path)


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its decimal token ids and decoded text."""
    tokenizer = TokenizerFile(spark, tokenizer_path(TOKENIZER))
    docs = read_table(spark, data_dir, "documents")
    return docs.withColumn("coded", bpe.encode_and_decode("text", tokenizer)).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.text", 256).alias("decoded_sha256"),
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""
    spans_df = read_table(spark, data_dir, "documents").select(
        "doc_id", pii.find_spans("text").alias("found")
    )
    return spans_df.select(
        "doc_id",
        *[
            size(pii.filter_spans("found", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ],
        sha2(pii.format_spans(pii.filter_spans("found", *pii.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        pii.format_spans("found").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 other vectors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), k=20
    )


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 other vectors by inner product for each vector whose id is divisible by 50.

    Vectors are first quantised in steps of 1/256.
    """
    vectors = exact_search.quantise(
        read_table(spark, data_dir, "embeddings"), scale=256
    )
    return exact_search.top_k_inner_products(
        vectors, vectors.where(col("vec_id") % 50 == 0), k=5
    )


TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS numbers
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.numbers, v.numbers)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train a quality model on the labels outside the holdout set, with log-bucketed length as the only metadata."""
    labels = read_table(docs.sparkSession, data_dir, "labels").where(~is_held_out())
    return quality.QualityModel.train(docs, labels, metadata=["floor(log2(n_chars))"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label at threshold 0.3, and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.THRESHOLD).cast("int")
    )


def train_language_model(docs: DataFrame) -> language.TextModel:
    """Train a language identification model on the ``lang`` labels of the documents outside the holdout set."""
    return language.TextModel.train(docs.where(~is_held_out()))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page; each row has either a ``doc_id`` or a ``page_id``.

    Pages are classified by article text, declared language and URL, and documents by text and source.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    declared_lang = language.declared_language("html").alias("declared")
    page_inputs = pages.select(
        "page_id", "url", declared_lang, extraction.main_text("html").alias("text")
    )
    df = docs.select("doc_id", col("source").alias("url"), "text").unionByName(
        page_inputs, allowMissingColumns=True
    )
    return language.identify_languages(
        df, train_language_model(docs), ["doc_id", "page_id"], "text", "url", "declared"
    )
