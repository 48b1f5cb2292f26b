"""Tokenize text with a ``tokenizers`` file, caching so that each distinct word is encoded about once per worker.

The library takes a microsecond per byte to encode full text, and spends nearly all of that on repeated words.
"""

import json
import os
import re
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from newslens.functions.columns import ColumnOrName
from newslens.llm.batches import to_list_array, batch_udf, list_offsets

IDS_TYPE = pa.list_(pa.int32())
# Size limit of each worker's word cache. Common words appear early, so they are cached before it fills up.
MEMORY_BYTES = 24 * 2**20

# Normalizer and pre-tokenizer steps of lowercasing tokenizers that drop whitespace and use an end-of-word suffix.
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Letters whose composition and lowercasing are the same in every Unicode version.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A local ``tokenizers`` JSON file, broadcast so that executors do not need their own copy."""

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_text(encoding="utf-8")
        self.spec = json.loads(content)
        self._shared = spark.sparkContext.broadcast({"content": content})

    @property
    def vocabulary_size(self) -> int:
        """The maximum token id plus one."""
        return max(vocabulary(self.spec).values()) + 1

    def per_worker(self, build: Callable[[str], Any]) -> Callable[[], Any]:
        """Return a getter for ``build(file content)``, which is computed once per worker and cached across tasks."""
        return partial(_built_once, self._shared, build)

    def encode(self, text: ColumnOrName, end_id: int | None = None) -> Column:
        """Encode the full text without special tokens and append ``end_id`` if given. Null is treated as empty."""
        get_encoder = self.per_worker(_library_encoder)
        return batch_udf(
            lambda texts: _append_end_id(get_encoder()(texts.fill_null("")), end_id),
            "array<int>",
        )(text)


def vocabulary(spec: dict) -> dict[str, int]:
    """Return the token-to-id mapping of a parsed tokenizer file, including added tokens."""
    tokens = spec["model"]["vocab"]
    token_to_id = (
        tokens
        if isinstance(tokens, dict)
        else {token: index for index, (token, _) in enumerate(tokens)}
    )
    return token_to_id | {
        token["content"]: token["id"] for token in spec["added_tokens"]
    }


def _built_once(shared: Broadcast, build: Callable[[str], Any]) -> Any:
    cache = shared.value
    if build.__name__ not in cache:
        cache[build.__name__] = build(cache["content"])
    return cache[build.__name__]


def _append_end_id(ids: pa.Array, end_id: int | None) -> pa.Array:
    if end_id is None:
        return ids
    offsets = list_offsets(ids)
    return to_list_array(
        offsets + np.arange(len(offsets)),
        np.insert(ids.flatten().to_numpy(), offsets[1:], end_id),
    )


def get_preprocessing_steps(spec: dict) -> list[dict]:
    """Return a tokenizer's normalizer and pre-tokenizer steps, in order."""
    stages = [
        (spec["normalizer"], "normalizers"),
        (spec["pre_tokenizer"], "pretokenizers"),
    ]
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]


def has_literal_added_tokens(spec: dict) -> bool:
    """Return whether all added tokens have the form ``<|name|>`` and are matched verbatim."""
    options = ("normalized", "single_word", "lstrip", "rstrip")
    added_tokens = spec["added_tokens"]
    return all(
        re.fullmatch(r"<\|[a-z]\w*\|>", token["content"])
        and not any(map(token.get, options))
        for token in added_tokens
    )


class WordwiseEncoder:
    """Pre-tokenizes texts into words and caches their ids, calling ``encode_words`` only for cache misses."""

    def __init__(self, spec: dict, encode_words: Callable[[list[str]], pa.Array]):
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_white_space = get_preprocessing_steps(spec) == _WORD_END_STEPS
        added_token_pattern = "|".join(
            re.escape(token["content"]) for token in spec["added_tokens"]
        )
        self._added = re.compile(f"({added_token_pattern or '(?!)'})")
        self._encode_words = encode_words
        self._known = pa.array([""])
        self._known_ids = pa.array([[]], IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if not self._drops_white_space:
            words = pa.array(map(self._words, texts.to_pylist()), pa.list_(pa.string()))
            return _encode_and_concat(words, self._look_up)
        chunks = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return _encode_and_concat(
            chunks,
            lambda distinct: _encode_and_concat(
                self._words_of_chunks(distinct), self._look_up
            ),
        )

    def _words(self, text: str) -> list[str]:
        """Split text into words, keeping added tokens intact and normalizing and pre-tokenizing the rest."""
        words = []
        for index, part in enumerate(self._added.split(text)):
            if index % 2:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    normalized[start:end]
                    for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    def _words_of_chunks(self, chunks: pa.Array) -> pa.Array:
        """Split whitespace-delimited chunks into words.

        Nearly all chunks are plain letters with optional trailing punctuation. Only the rest fall back to the library.
        """
        stems = pc.ascii_rtrim(chunks, string.punctuation)
        suffixes = pc.utf8_ltrim(chunks, _PLAIN_LETTERS)
        needs_fallback = pc.not_equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        fallback_words = pa.array(
            [
                " ".join(self._words(chunk))
                for chunk in chunks.filter(needs_fallback).to_pylist()
            ],
            pa.string(),
        )
        fast_path_words = pc.binary_join_element_wise(
            pc.utf8_lower(stems), suffixes, " "
        )
        return pc.split_pattern(
            pc.replace_with_mask(fast_path_words, needs_fallback, fallback_words), " "
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_indices = (
            pc.index_in(self._known, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        ids = self._known_ids
        if len(uncached_words):
            cache_indices[cache_indices < 0] = len(ids) + np.arange(len(uncached_words))
            ids = pa.concat_arrays(
                [ids, self._encode_words(uncached_words.to_pylist())]
            )
            if self._known.nbytes + uncached_words.nbytes + ids.nbytes <= MEMORY_BYTES:
                self._known, self._known_ids = (
                    pa.concat_arrays([self._known, uncached_words]),
                    ids,
                )
        return ids.take(cache_indices)


def _encode_and_concat(
    string_lists: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the concatenated ids for each list of strings, encoding each distinct string once."""
    dict_encoded = string_lists.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return to_list_array(ids.offsets.to_numpy()[list_offsets(string_lists)], ids.values)


def _library_encoder(content: str) -> Callable[[pa.Array], pa.Array]:
    """Build a per-word encoder if the tokenizer is known to support it, otherwise a per-text encoder."""
    spec = json.loads(content)
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]

    suffix = spec["model"].get("end_of_word_suffix")
    if not (
        suffix
        and get_preprocessing_steps(spec) == _WORD_END_STEPS
        and has_literal_added_tokens(spec)
    ):
        return lambda texts: pa.concat_arrays(
            [pa.array(encode([text]), IDS_TYPE) for text in texts.to_pylist()]
        )

    tokenizer.normalizer = None
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.CharDelimiterSplit(" "),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    word_end_ids = [
        token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token.endswith(suffix)
    ]
    word_end_ids = np.array(
        word_end_ids + [token["id"] for token in spec["added_tokens"]]
    )

    def encode_words(words: list[str]) -> pa.Array:
        lines = [
            " ".join(words[start : start + 256]) for start in range(0, len(words), 256)
        ]
        ids = np.fromiter(chain.from_iterable(encode(lines)), np.int32)
        return to_list_array(
            np.append(0, np.flatnonzero(np.isin(ids, word_end_ids)) + 1), ids
        )

    return WordwiseEncoder(spec, encode_words)
