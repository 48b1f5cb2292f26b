"""Test the trie encoder, the decoder and per-word encoding against the ``tokenizers`` library run on whole texts."""

import hashlib
import json
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newslens.llm import bpe, queries
from newslens.llm.tokenizer import TokenizerFile, WordwiseEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows_equal, make_dataframe

TOKENIZER_FILES = [queries.TOKENIZER, "byte_bpe_50k.json"]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def path(request) -> str:
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path) -> WordwiseEncoder:
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    return WordwiseEncoder(spec, bpe.MergeRules(spec).encode_words)


def test_encode_and_decode_match_library_on_edge_cases(spark, path, library, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    tokenizer = TokenizerFile(spark, path)
    docs_df = (
        add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "ids")
        .coalesce(1)
        .withColumn("ids", bpe.encode("text", tokenizer))
    )
    result_df = docs_df.select(
        "doc_id",
        "ids",
        tokenizer.encode("text", end_id=7),
        bpe.decode("ids", tokenizer),
    )
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(
        result_df,
        [
            (doc_id, ids, [*ids, 7], library.decode(ids, skip_special_tokens=False))
            for doc_id, ids in enumerate(expected_ids)
        ],
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(st.sampled_from("aabst'.!  \n1Éß́ ") | st.characters(codec="utf-8")),
        max_size=8,
    )
)
def test_encode_matches_library_on_arbitrary_text(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_full_cache_does_not_affect_encoding(library, encoder, monkeypatch):
    monkeypatch.setattr("newslens.llm.tokenizer.MEMORY_BYTES", 0)
    for text in (generate_text(1, 500), generate_text(2, 500), generate_text(1, 500)):
        assert encoder(pa.array([text])).to_pylist() == [
            library.encode(text, add_special_tokens=False).ids
        ]


def test_trie_encoder_matches_rank_based_merging_on_all_short_words():
    rules = [
        ["a", "a"],
        ["b", "a"],
        ["a", "b"],
        ["aa", "aa"],
        ["ab", "a"],
        ["a", "aa"],
        ["ba", "ba"],
        ["b", "b"],
    ]
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", *map("".join, rules)])
    }

    def merge_by_rank(tokens: list[str]) -> list[int]:
        while candidates := [
            (rules.index([*pair]), pos)
            for pos, pair in enumerate(pairwise(tokens))
            if [*pair] in rules
        ]:
            _, pos = min(candidates)
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        return [vocab[token] for token in tokens]

    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    merges = bpe.MergeRules(
        {"model": {"vocab": vocab, "merges": rules}, "added_tokens": []}
    )
    assert merges.encode_words(words).to_pylist() == [
        merge_by_rank(list(word)) for word in words
    ]


def test_decode_ignores_nulls_and_unknown_ids(spark, path, library):
    ids_df = make_dataframe(
        spark, "ids array<int>", [(None,), ([],), ([-5, None, 99_999, 400],)]
    )
    assert_rows_equal(
        ids_df.coalesce(1).select(bpe.decode("ids", TokenizerFile(spark, path))),
        [("",), ("",), (library.decode([400]),)],
    )


def test_rejects_unsupported_tokenizer_type(spark, path):
    tokenizer = TokenizerFile(spark, path)
    tokenizer.spec["model"]["type"] = "WordPiece"
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.encode("text", tokenizer)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS[:9], []])
def test_bpe_digests_match_library(spark, tmp_path, library_ids, texts):
    def compute_digests(ids: list[int]) -> list[str]:
        return [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decode(ids, False))
        ]

    decode = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER)).decode
    expected = [
        (doc_id, len(ids), *compute_digests(ids))
        for doc_id, ids in enumerate(map(library_ids, texts))
    ]
    assert_rows_equal(
        queries.bpe_digests(spark, write_tables(tmp_path, documents=enumerate(texts))),
        expected,
    )
