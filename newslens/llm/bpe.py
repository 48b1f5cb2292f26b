"""Byte-pair encoding (BPE) and decoding, with encoding work shared across common prefixes.

Dropping the last token of a BPE encoding gives the encoding of the remaining prefix, so an encoding is determined by
the last token of each prefix. That token is the unique suffix in the vocabulary that BPE does not merge with the
preceding token. Distinct words are inserted into a trie, and a depth-first traversal computes this state once per
node, regardless of how many words share it.
"""

import json
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from newslens.functions.columns import ColumnOrName
from newslens.llm.batches import (
    to_list_array,
    batch_udf,
    list_offsets,
    lengths_to_offsets,
    iter_slices,
)
from newslens.llm.tokenizer import (
    IDS_TYPE,
    TokenizerFile,
    WordwiseEncoder,
    has_literal_added_tokens,
    get_preprocessing_steps,
    vocabulary,
)

# Limit the trie size to bound memory. Words are sorted first, so almost no prefix sharing is lost.
WORDS_PER_TRIE = 8192
PAIR_CACHE_SIZE = 500_000
_WORD_END = ""

# Byte-level vocabularies map these bytes to themselves and the rest, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMAPPED_BYTES = {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


def encode(text: ColumnOrName, tokenizer: TokenizerFile) -> Column:
    """Encode text to token ids, matching the ``tokenizers`` library without special tokens, truncation or padding.

    Null or empty text produces no ids. An added token that appears in the text is encoded as its own id. Raises
    ``ValueError`` if the tokenizer is not byte-level BPE.
    """
    _check_supported(tokenizer.spec)
    get_encoder = tokenizer.per_worker(_build_trie_encoder)
    return batch_udf(lambda texts: get_encoder()(texts.fill_null("")), "array<int>")(
        text
    )


def decode(ids: ColumnOrName, tokenizer: TokenizerFile) -> Column:
    """Decode token ids to text, keeping special tokens. Null lists are treated as empty and unknown ids are skipped.

    The output matches the ``tokenizers`` library: if no decoder is configured, the raw tokens are joined with spaces.
    """
    _check_supported(tokenizer.spec)
    get_decoder = tokenizer.per_worker(_build_decoder)
    return batch_udf(lambda id_lists: get_decoder()(id_lists), "string")(ids)


def encode_and_decode(text: ColumnOrName, tokenizer: TokenizerFile) -> Column:
    """Return a struct of the token ``ids`` and their decoded ``text``. Both steps run in one worker to save memory."""
    _check_supported(tokenizer.spec)
    get_encoder = tokenizer.per_worker(_build_trie_encoder)
    get_decoder = tokenizer.per_worker(_build_decoder)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts.fill_null(""))
        return pa.StructArray.from_arrays(
            [ids, pa.concat_arrays([*map(get_decoder(), iter_slices(ids))])],
            ["ids", "text"],
        )

    return batch_udf(round_trip, "struct<ids: array<int>, text: string>")(text)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    last_step = [{}, *get_preprocessing_steps(spec)][-1]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    is_plain_bpe = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    is_byte_level = (
        last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
    )
    is_decodable = not spec["decoder"] or spec["decoder"]["type"] == "ByteLevel"
    if not (
        is_plain_bpe
        and is_byte_level
        and is_decodable
        and has_literal_added_tokens(spec)
    ):
        raise ValueError(
            "expected plain byte-level BPE without a prefix space, with added tokens like <|name|>"
        )


class MergeRules:
    """A BPE model's merge rules and the trie traversal that applies them."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(rules)
        }
        self._verdicts: dict[tuple[int, int], bool] = {}
        # Map each token that BPE can produce to the merge that creates it: (rank, left id, right id).
        self._origins = {
            vocab[token]: (-1, -1, -1)
            for token in vocab
            if len(token.removesuffix(self._suffix)) == 1
        }
        for rank, (left, right) in enumerate(rules):
            parts = vocab[left], vocab[right]
            if all(part in self._origins for part in parts) and self._stay_apart(
                *parts, until=rank
            ):
                self._origins.setdefault(vocab[left + right], (rank, *parts))
        self._tokens = {
            token: token_id
            for token, token_id in vocab.items()
            if token_id in self._origins
        }
        self._longest = max(map(len, self._tokens))

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked below ``until`` crosses the boundary between two adjacent tokens.

        The tokens' own merges are undone in reverse order. Each pair that spans the boundary must remain unmerged
        until another merge consumes one of its tokens. Merges with equal rank are applied left to right.
        """
        while self._ranks.get((left, right), math.inf) >= until:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, until = left_end, left_rank
            elif right_rank >= 0:
                right, until = right_start, right_rank + 1
            else:
                return True
        return False

    def encode_words(self, words: list[str]) -> pa.Array:
        """Encode distinct, non-empty words to token ids."""
        encodings = {word: [token_id] for word, token_id in self._added.items()}
        sorted_words = sorted(word for word in words if word not in encodings)
        for start in range(0, len(sorted_words), WORDS_PER_TRIE):
            if len(self._verdicts) > PAIR_CACHE_SIZE:
                self._verdicts.clear()
            encodings |= self._walk(
                self._trie(sorted_words[start : start + WORDS_PER_TRIE])
            )
        return pa.array([encodings[word] for word in words], IDS_TYPE)

    def _trie(self, words: list[str]) -> dict:
        """Build a trie of nested dicts with one edge per byte. A word's last edge includes the end-of-word suffix."""
        root: dict = {}
        for word in words:
            symbols = word.encode().decode("latin-1").translate(_REMAPPED_BYTES)
            node = root
            for edge in (*symbols[:-1], symbols[-1] + self._suffix):
                node = node.setdefault(edge, {})
            node[_WORD_END] = word
        return root

    def _walk(self, root: dict) -> dict[str, list[int]]:
        """Encode words depth-first. ``states[d]`` is the last token and its size for the current ``d``-byte prefix."""
        encodings, states = {}, [(-1, 0)]
        stack = [(1, "", edge, node) for edge, node in root.items()]
        while stack:
            depth, context, edge, node = stack.pop()
            states[depth:] = [self._last_token(context, edge, depth, states)]
            next_context = (context + edge)[-self._longest :]
            for next_edge, child in node.items():
                if next_edge == _WORD_END:
                    encodings[child] = _backtrack_ids(states)
                else:
                    stack.append((depth + 1, next_context, next_edge, child))
        return encodings

    def _last_token(
        self, context: str, edge: str, depth: int, states: list[tuple[int, int]]
    ) -> tuple[int, int]:
        symbols = context + edge
        tokens = self._tokens
        pair_cache = self._verdicts
        max_size = len(context) + 1
        for start in range(max_size):
            token = tokens.get(symbols[start:])
            if token is None:
                continue
            size = max_size - start
            if size == depth:
                return token, size
            pair = states[depth - size][0], token
            if (is_valid_pair := pair_cache.get(pair)) is None:
                is_valid_pair = pair_cache[pair] = self._stay_apart(*pair)
            if is_valid_pair:
                return token, size
        raise ValueError(
            f"no token ends {symbols!r}: the vocabulary lacks a byte, or its merges are out of order"
        )


def _backtrack_ids(states: list[tuple[int, int]]) -> list[int]:
    ids, depth = [], len(states) - 1
    while depth:
        token, size = states[depth]
        ids.append(token)
        depth -= size
    return ids[::-1]


def _build_trie_encoder(content: str) -> WordwiseEncoder:
    spec = json.loads(content)
    return WordwiseEncoder(spec, MergeRules(spec).encode_words)


def _build_decoder(content: str) -> Callable[[pa.Array], pa.Array]:
    spec = json.loads(content)
    id_to_token = {token_id: token for token, token_id in vocabulary(spec).items()}
    known_ids = np.array(list(id_to_token))
    tokens = [id_to_token.get(token_id, "") for token_id in range(known_ids.max() + 1)]
    if spec["decoder"]:
        byte_map = {code_point: byte for byte, code_point in _REMAPPED_BYTES.items()}
        pieces, separator = (
            pa.array([token.translate(byte_map).encode("latin-1") for token in tokens]),
            b"",
        )
    else:
        pieces, separator = pa.array(tokens), " "

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid = np.isin(ids, known_ids)
        joined = pc.binary_join(
            to_list_array(
                lengths_to_offsets(valid)[list_offsets(id_lists)],
                pieces.take(ids[valid]),
            ),
            separator,
        )
        return (
            pa.array([text.decode(errors="replace") for text in joined.to_pylist()])
            if spec["decoder"]
            else joined
        )

    return decode_batch
