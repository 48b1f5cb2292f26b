"""A pretrained entity tagger stored as a table of feature weights, with greedy left-to-right decoding.

When a token's ``feature`` equals ``value``, ``weight`` is added to the score of ``tag``. The features are the lowercase
``word``, ``previous_word`` and ``next_word``, the ``suffix`` (last three code points), the ``shape`` and ``next_shape``
(``X`` if the token starts with an uppercase letter, else ``x``), and the ``previous_tag``. Positions outside the text
are padded with the empty string.
"""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from newslens.models.encoder import WordTable, model_size_limit
from newslens.sources.tables import SCHEMAS, read_parquet
from newslens.sources.workspace import collect_bounded

FEATURES = (
    "word",
    "previous_word",
    "next_word",
    "suffix",
    "shape",
    "next_shape",
    "previous_tag",
)


@dataclass(frozen=True, eq=False)
class PerceptronTagger:
    """A tagger with one weight table per feature. ``tags`` is sorted by code point, and ties go to the first tag."""

    tags: pa.Array
    weights: dict[str, WordTable]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a tagger from a Parquet table of feature, value, tag and weight."""
        weights_df = read_parquet(spark, path, SCHEMAS["supplied_tagger"])
        table = collect_bounded(
            weights_df, model_size_limit(spark), "weights in the tagger"
        )
        tags = table["tag"].unique().sort()

        def build_weight_table(feature: str) -> WordTable:
            rows = table.filter(pc.equal(table["feature"], feature))
            values = rows["value"].combine_chunks().dictionary_encode()
            matrix = np.zeros((len(values.dictionary), len(tags)), np.int64)
            matrix[
                values.indices.to_numpy(), pc.index_in(rows["tag"], tags).to_numpy()
            ] = rows["weight"].to_numpy()
            return WordTable(values.dictionary, matrix)

        return cls(tags, {feature: build_weight_table(feature) for feature in FEATURES})

    def __call__(self, token_lists: pa.ListArray) -> pa.Array:
        """Predict one tag per token, decoding one position at a time, vectorized across all texts."""
        lengths = token_lists.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths)[lengths > 0]
        positions = ends - lengths[lengths > 0]
        scores = self._fixed_scores(token_lists.flatten(), positions, ends - 1)
        transitions = self._look_up("previous_tag", [*self.tags.to_pylist(), ""])
        tag_ids = np.zeros(len(scores), np.int64)
        prev_tag_ids = np.full(len(positions), -1)
        while len(positions):
            tag_ids[positions] = (scores[positions] + transitions[prev_tag_ids]).argmax(
                axis=1
            )
            has_next = positions + 1 < ends
            prev_tag_ids = tag_ids[positions[has_next]]
            positions = positions[has_next] + 1
            ends = ends[has_next]
        return self.tags.take(tag_ids)

    def _fixed_scores(
        self, tokens: pa.Array, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> np.ndarray:
        """Score each token on all features except the previous tag. Token ID -1 is padding at text boundaries."""
        encoded = tokens.dictionary_encode()
        vocabulary = encoded.dictionary.to_pylist()
        token_ids = encoded.indices.to_numpy()
        prev_ids = np.roll(token_ids, 1)
        next_ids = np.roll(token_ids, -1)
        prev_ids[first_indices] = next_ids[last_indices] = -1
        lowercase_words = [*map(str.lower, vocabulary), ""]
        shapes = [
            *[
                "X" if unicodedata.category(token[0]) == "Lu" else "x"
                for token in vocabulary
            ],
            "",
        ]
        features = {
            "word": (lowercase_words, token_ids),
            "previous_word": (lowercase_words, prev_ids),
            "next_word": (lowercase_words, next_ids),
            "suffix": ([word[-3:] for word in lowercase_words], token_ids),
            "shape": (shapes, token_ids),
            "next_shape": (shapes, next_ids),
        }
        return sum(
            self._look_up(feature, values)[ids]
            for feature, (values, ids) in features.items()
        )

    def _look_up(self, feature: str, values: list[str]) -> np.ndarray:
        table = self.weights[feature]
        weights = np.zeros((len(values), len(self.tags)), np.int64)
        indices = table.places_of(pa.array(values))
        weights[indices >= 0] = table.vectors[indices[indices >= 0]]
        return weights
