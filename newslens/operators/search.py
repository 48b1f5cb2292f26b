"""Keyword search over headings, ranked by Okapi BM25."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    size,
    struct,
    when,
)

from newslens.functions.text import words
from newslens.operators.ranking import top_k_per_group
from newslens.sources.workspace import materialize

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1, B = 1.2, 0.75


def search(headlines: DataFrame, queries: Sequence[str], k: int = 20) -> DataFrame:
    """Return the top ``k`` distinct headings for each query, with ``rank`` and ``score``.

    All queries share one pass over the headings, which computes only the document lengths and the frequency of
    each query term.
    """
    if not queries:
        raise ValueError("give at least one query")
    terms_by_query = _tokenize(headlines.sparkSession, queries)
    terms = sorted(
        {term for query_terms in terms_by_query.values() for term in query_terms}
    )
    documents = materialize(_term_frequencies(headlines, terms))
    num_docs, mean_length, *doc_freqs = documents.agg(
        count("*"),
        avg("length"),
        *[count_if(col("frequencies")[i] > 0) for i in range(len(terms))]
    ).first()

    def score_term(term: str) -> Column:
        index = terms.index(term)
        term_freq = col("frequencies")[index]
        idf = math.log(
            1 + (num_docs - doc_freqs[index] + 0.5) / (doc_freqs[index] + 0.5)
        )
        return (
            idf
            * (K1 + 1)
            * term_freq
            / (term_freq + K1 * (1 - B + B * col("length") / (mean_length or 1)))
        )

    scores = [
        struct(
            lit(query).alias("query"),
            sum(map(score_term, query_terms), lit(0.0)).alias("score"),
        )
        for query, query_terms in terms_by_query.items()
    ]
    scored = documents.where(col("heading").isNotNull()).select(
        "heading", inline(array(*scores))
    )
    ranked = top_k_per_group(
        scored.where(col("score") > 0), ["query"], [desc("score"), "heading"], k
    )
    return ranked.select("query", "rank", "heading", "score")


def _tokenize(spark: SparkSession, queries: Sequence[str]) -> dict[str, list[str]]:
    """Return each query's distinct terms, using the same tokenizer as the headings."""
    terms = [array_distinct(words(lit(query))) for query in queries]
    return dict(zip(queries, spark.range(1, numPartitions=1).select(terms).first()))


def _term_frequencies(headlines: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Compute length and term frequencies per distinct heading. ``heading`` is set to null if no term matches."""
    tokenized = (
        headlines.select("heading")
        .dropna()
        .distinct()
        .withColumn("words", words("heading"))
    )
    frequencies = array(
        *[size("words") - size(array_remove("words", term)) for term in terms]
    )
    doc_stats = tokenized.select(
        "heading",
        size("words").alias("length"),
        frequencies.cast("array<int>").alias("frequencies"),
    )
    return doc_stats.withColumn(
        "heading", when(array_max("frequencies") > 0, col("heading"))
    )
