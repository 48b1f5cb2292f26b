"""Language identification by Bayesian fusion of a document's text, markup and URL.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over hashed byte trigrams. Its predictions on the corpus itself serve as soft votes, from
which the other two factors are estimated by grouped aggregation. The prior is smoothed hierarchically: corpus, URL
suffix, domain, host. The text likelihood dominates for long texts, while short texts rely more on the prior.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    regexp_extract,
    struct,
)

from newslens.functions.columns import (
    ColumnOrName,
    as_column,
    empty_as_null,
    with_pushdown_barrier,
    is_non_empty,
)
from newslens.llm.addresses import extract_domain, extract_host, extract_suffix
from newslens.llm.batches import EncodedWords, batch_udf, iter_slices
from newslens.models.arrays import sparse_product, sum_over_batches, to_lists, to_matrix
from newslens.operators.skew import salted_join
from newslens.sources.workspace import collect_bounded, materialize

# Language code for text that has no letters or matches no known language.
UNDETERMINED = "und"
BUCKET_BITS = 15
# Exceeds the number of two-letter language codes. At this limit the model takes 130 MB.
MAX_LANGUAGES = 500
# Pseudo-count, in documents, that each level of the hierarchical prior gives to its parent level.
SMOOTHING = 10.0
# Probability that a word's language differs from its text's, or a page's from its host's. Caps any one's influence.
OUT_OF_LANGUAGE_RATE = 0.02
# Assumed accuracy of a declared language or country suffix, before it is updated from the corpus.
HINT_WEIGHT = 0.7
# Country suffixes, keyed by their dominant language.
SUFFIXES_BY_LANGUAGE = {
    "de": "de at li",
    "en": "uk us au nz ie gov edu",
    "es": "es mx ar cl pe ve uy ec",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
_PREDICTION_SCHEMA = (
    "struct<language: string, confidence: double, text_language: string>"
)


def declared_language(html: ColumnOrName) -> Column:
    """Extract the primary language from the ``html`` tag, else the content-language ``meta`` tag; null if absent."""
    code_pattern = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    patterns = [
        rf"(?i)<html\b[^<>]*?[\s:]lang{code_pattern}",
        rf"(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent{code_pattern}",
    ]
    return lower(
        coalesce(
            *[empty_as_null(regexp_extract(html, pattern, 1)) for pattern in patterns]
        )
    )


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each byte trigram in the words' lower-cased, space-padded letters."""
    letters = pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
    non_alpha_mask = pc.invert(pc.utf8_is_alpha(letters))
    cleaned = pc.replace_substring_regex(
        letters.filter(non_alpha_mask), r"[^\pL\pM]+", " "
    )
    letters = pc.replace_with_mask(letters, non_alpha_mask, cleaned)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(letters)], letters), " ")[
        0
    ].as_py()
    utf8_bytes = np.frombuffer(f" {joined} ".encode(), np.uint8).astype(np.uint32)
    centres = np.flatnonzero(utf8_bytes != ord(" "))
    word_indices = np.repeat(
        np.arange(len(letters)), pc.binary_length(letters).to_numpy() + 1
    )[centres - 1]
    trigrams = (
        utf8_bytes[centres - 1] << 16
        | utf8_bytes[centres] << 8
        | utf8_bytes[centres + 1]
    )
    return word_indices, (
        trigrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS)
    ).astype(np.intp)


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _softmax(scores: np.ndarray) -> np.ndarray:
    return _normalise_weights(np.exp(scores - scores.max(axis=1, keepdims=True)))


@dataclass(frozen=True, eq=False)
class TextModel:
    """Trigram model with log probabilities ``log_chances[bucket, language]``; uniform for ``UNDETERMINED`` (index 0)."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame, text: str = "text", language: str = "lang") -> Self:
        """Fit the model on trigram counts from each labelled document's full text. Skips null and empty labels."""
        labelled_df = docs.select(text, language).toDF("text", "language")
        labelled_df = labelled_df.where(
            is_non_empty("language") & (col("language") != UNDETERMINED)
        )
        labels = collect_bounded(
            labelled_df.select("language").distinct(), MAX_LANGUAGES, "languages"
        )[0].sort()
        languages = (UNDETERMINED, *labels.to_pylist())
        [counts] = sum_over_batches(
            labelled_df,
            partial(_count_trigrams, languages),
            [(2**BUCKET_BITS, len(languages))],
        )
        # Smooth by interpolation, not pseudo-counts, so unseen trigrams are equally likely whatever the training size.
        counts[:, ~counts.any(axis=0)] = 1
        frequencies = counts / counts.sum(axis=0)
        return cls(languages, np.log(0.99 * frequencies + 0.01 / len(counts)))

    def likelihoods(self, text: ColumnOrName) -> Column:
        """Return the full text's likelihood per language, normalised to sum to 1, or all zeros if it has no letters."""
        return batch_udf(self._likelihoods, "array<double>")(text)

    def _likelihoods(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        word_indices, buckets = _hash_trigrams(words.distinct)
        # Overlapping trigrams are highly correlated, so each gets half weight.
        word_probs = _softmax(
            sparse_product(
                word_indices, buckets, 0.5, len(words.distinct), self.log_chances
            )
        )
        log_probs = np.log(
            (1 - OUT_OF_LANGUAGE_RATE) * word_probs
            + OUT_OF_LANGUAGE_RATE / len(self.languages)
        )
        trigram_counts = np.bincount(word_indices, minlength=len(words.distinct))
        totals = sparse_product(
            words.rows,
            words.codes,
            1.0,
            len(texts),
            np.column_stack([log_probs, trigram_counts]),
        )
        return to_lists(_softmax(totals[:, :-1]) * (totals[:, -1:] > 0))


def _count_trigrams(
    languages: Sequence[str], batch: pa.RecordBatch
) -> list[np.ndarray]:
    counts = np.zeros((2**BUCKET_BITS, len(languages)))
    for language in batch["language"].unique():
        for texts in iter_slices(
            batch["text"].filter(pc.equal(batch["language"], language))
        ):
            words = EncodedWords.of(texts)
            word_indices, buckets = _hash_trigrams(words.distinct)
            word_counts = np.bincount(words.codes, minlength=len(words.distinct))
            counts[:, languages.index(language.as_py())] += np.bincount(
                buckets, word_counts[word_indices], len(counts)
            )
    return [counts]


def identify_languages(
    rows: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    text: ColumnOrName = "text",
    url: ColumnOrName | None = None,
    declared: ColumnOrName | None = None,
) -> DataFrame:
    """Return each row's ``keys``, most likely ``language``, its probability as ``confidence``, and ``text_language``,
    the prediction from the text alone.

    Text that is null or has no letters is ``UNDETERMINED`` with confidence 0. Null URLs and null or unknown declared
    languages are ignored. Ties resolve to ``UNDETERMINED``, then to the alphabetically first language code. Duplicate
    rows each contribute a vote and each get a result; a row's own vote is excluded from its prior.
    """
    languages = model.languages
    null_str = lit(None).cast("string")
    declared_index = (
        array_position(
            lit(list(languages)), null_str if declared is None else as_column(declared)
        )
        - 1
    )
    evidence_df = materialize(
        rows.select(
            struct(*keys).alias("keys"),
            extract_host(null_str if url is None else url).alias("host"),
            greatest(declared_index, lit(0)).alias("declared"),
            model.likelihoods(text).alias("votes"),
        )
    )
    tallies = np.zeros((len(languages), len(languages)))
    for index, votes in _sum_votes(evidence_df, ["declared"], len(languages)).collect():
        tallies[index] = votes
    joined_df = salted_join(
        evidence_df,
        _aggregate_host_votes(evidence_df, len(languages)),
        ["host"],
        "left",
    )
    levels = [
        coalesce(level, "votes").alias(level)
        for level in ("suffix_votes", "domain_votes", "host_votes")
    ]
    predict_udf = batch_udf(
        partial(_combine_evidence, languages, tallies), _PREDICTION_SCHEMA
    )
    result_df = joined_df.select(
        "keys",
        predict_udf(struct("votes", "declared", "suffix", *levels)).alias("verdict"),
    )
    return result_df.select("keys.*", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    predictions: DataFrame,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep rows whose ``doc_id`` has a confident prediction in ``languages`` (default: any known language).

    Rows with a null id are dropped, as are all rows of an id with any prediction that fails the filter.
    """
    is_allowed = (
        col("language") != UNDETERMINED
        if languages is None
        else col("language").isin(*languages)
    )
    flagged = predictions.select(
        "doc_id",
        with_pushdown_barrier(is_allowed & (col("confidence") >= min_confidence)).alias(
            "accepted"
        ),
    )
    # Anti-join on the rejected ids: they are the smaller side, which Spark broadcasts if the materialised size allows.
    rejected = materialize(flagged.where(~col("accepted")).select("doc_id"))
    return docs.where(col("doc_id").isNotNull()).join(
        rejected, docs["doc_id"] == rejected["doc_id"], "left_anti"
    )


def _sum_votes(rows: DataFrame, keys: Sequence[str], num_languages: int) -> DataFrame:
    return rows.groupBy(*keys).agg(
        array(*[F.sum(col("votes")[i]) for i in range(num_languages)]).alias("votes")
    )


def _aggregate_host_votes(evidence_df: DataFrame, num_languages: int) -> DataFrame:
    """Return one row per host with its suffix and the vote totals at host, domain and suffix level."""
    totals_df = _sum_votes(
        evidence_df.where(col("host").isNotNull()), ["host"], num_languages
    )
    hosts_df = materialize(
        totals_df.withColumns(
            {"domain": extract_domain("host"), "suffix": extract_suffix("host")}
        )
    )
    df = hosts_df.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        df = salted_join(
            df,
            _sum_votes(hosts_df, [level], num_languages).toDF(level, f"{level}_votes"),
            [level],
        )
    return materialize(df)


def _combine_evidence(
    languages: Sequence[str], tallies: np.ndarray, rows: pa.StructArray
) -> pa.StructArray:
    """Combine the text likelihood, declared language and host prior into a prediction for each row.

    ``tallies[d, l]`` is the vote total for language ``l`` among rows that declare ``d``; ``d = 0`` means undeclared.
    """
    votes, declared, suffixes, *levels = rows.flatten()
    text_probs = to_matrix(votes)
    one_hot = np.eye(len(languages))
    prior = _normalise_weights(np.maximum(tallies.sum(axis=0) - text_probs, 0) + 1)

    suffix_lookup = {
        suffix: i
        for i, code in enumerate(languages)
        for suffix in SUFFIXES_BY_LANGUAGE.get(code, "").split()
    }
    hint_indices = np.array(
        [suffix_lookup.get(suffix, 0) for suffix in suffixes.to_pylist()]
    )
    prior += HINT_WEIGHT * (hint_indices > 0)[:, None] * (one_hot[hint_indices] - prior)
    # Subtract the child level's votes from its parent's to avoid double counting.
    level_votes = [*map(to_matrix, levels), text_probs]
    for parent, child in zip(level_votes, level_votes[1:]):
        prior = _normalise_weights(np.maximum(parent - child, 0) + SMOOTHING * prior)
    prior = (1 - OUT_OF_LANGUAGE_RATE) * prior + OUT_OF_LANGUAGE_RATE / len(languages)

    expected = HINT_WEIGHT * one_hot + (1 - HINT_WEIGHT) / len(languages)
    declared_probs = np.vstack(
        [
            np.ones(len(languages)),
            _normalise_weights((tallies + SMOOTHING * expected)[1:].T).T,
        ]
    )
    joint = text_probs * prior * declared_probs[declared.to_numpy()]
    confidence = joint.max(axis=1) / np.where(
        text_probs.any(axis=1), joint.sum(axis=1), 1
    )
    codes = pa.array(languages)
    columns = [
        codes.take(joint.argmax(axis=1)),
        confidence,
        codes.take(text_probs.argmax(axis=1)),
    ]
    return pa.StructArray.from_arrays(
        columns, ["language", "confidence", "text_language"]
    )
