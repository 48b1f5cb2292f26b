"""Tests for lossless round trips and corruption detection in entropy-coded token files."""

import zlib
from itertools import accumulate

import numpy as np
import pytest

from newslens.llm import queries
from newslens.llm.rans import Coder, CorruptDataError, FrequencyTable
from newslens.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    crc32,
    add_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows_equal, make_dataframe

TOKEN_IDS_SCHEMA = "doc_id bigint, ids array<int>"


def build_coder(ids: np.ndarray) -> Coder:
    return Coder(
        FrequencyTable.from_bytes(
            FrequencyTable.of_counts(np.bincount(ids, minlength=2)).to_bytes()
        )
    )


def generate_skewed_ids(count: int) -> np.ndarray:
    return np.random.default_rng(count).zipf(1.2, count) % 70_000


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 1025, 100_003])
def test_block_of_any_size_round_trips(count):
    for ids in (generate_skewed_ids(count), np.ones(count, int)):
        coder = build_coder(ids)
        assert np.array_equal(coder.decode(coder.encode(ids)), ids)


def test_large_block_compresses_near_entropy_and_supports_range_reads():
    ids = generate_skewed_ids(2_500_000)
    coder = build_coder(ids)
    counts = np.unique(ids, return_counts=True)[1]
    block = coder.encode(ids)
    assert 8 * len(block) < 1.03 * -(counts * np.log2(counts / len(ids))).sum()
    for start, end in [(0, 1), (2**20 - 1, 2**20 + 1), (2_400_000, 2_600_000)]:
        assert np.array_equal(coder.decode(block, start, end), ids[start:end])


def test_detects_corrupt_blocks_and_mismatched_frequency_table():
    ids = generate_skewed_ids(5000)
    coder = build_coder(ids)
    block = coder.encode(ids)
    # These blocks are deliberately corrupted; the last has an invalid segment checksum but a valid trailer checksum.
    bad_checksum_body = block[:20] + bytes(4) + block[24:-4]
    corrupt_blocks = [block[:-9], block[:900] + bytes([block[900] ^ 1]) + block[901:]]
    for corrupt_block in [
        *corrupt_blocks,
        bad_checksum_body + zlib.crc32(bad_checksum_body).to_bytes(4, "little"),
    ]:
        with pytest.raises(CorruptDataError):
            coder.decode(corrupt_block)
    with pytest.raises(CorruptDataError):
        build_coder(np.arange(70_000)).decode(block)
    with pytest.raises(ValueError, match="no slot"):
        build_coder(np.array([1])).encode(np.array([0]))


@pytest.mark.parametrize("vocabulary_size", [300, 100_000])
def test_files_store_documents_in_doc_id_order(
    spark, tmp_path, as_if_large, vocabulary_size
):
    rows = [
        (3 * n - 50, (generate_skewed_ids(n * n % 97) % vocabulary_size).tolist())
        for n in range(60)
    ]
    rows = [
        (None, [4]),
        (-90, None),
        (-80, [vocabulary_size - 1]),
        (-80, [vocabulary_size - 1]),
        *rows,
    ]
    docs = add_conflicting_columns(
        make_dataframe(spark, TOKEN_IDS_SCHEMA, reversed(rows)), "shard", "start"
    ).repartition(3)
    write_token_files(docs, f"{tmp_path}/corpus", vocabulary_size, block_ids=100)
    start_offsets = accumulate((len(ids or []) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids or []), ids or [])
        for (doc_id, ids), start in zip(rows, start_offsets)
    ]
    assert_rows_equal(read_token_files(spark, f"{tmp_path}/corpus"), expected)
    assert_rows_equal(
        read_token_files(spark, f"{tmp_path}/corpus", 700, 1500),
        [row for row in expected if 700 <= row[1] < 1500],
    )


@pytest.mark.parametrize("bad", [300, -1, None])
def test_invalid_token_id_fails_job_and_leaves_no_output(spark, tmp_path, bad):
    with pytest.raises(Exception, match="outside a vocabulary|not in range|nulls"):
        write_token_files(
            make_dataframe(spark, TOKEN_IDS_SCHEMA, [(1, [2, bad])]),
            f"{tmp_path}/corpus",
            300,
        )
    assert not (tmp_path / "corpus").exists()


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_audit_matches_reference_token_ids(spark, tmp_path, library_ids, texts):
    ids_per_doc = [[*library_ids(text), 1] for text in texts]
    start_offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (n, start, len(ids), crc32(ids))
        for n, (ids, start) in enumerate(zip(ids_per_doc, start_offsets))
    ]
    assert_rows_equal(
        queries.token_file_audit(
            spark, write_tables(tmp_path, documents=enumerate(texts))
        ),
        expected,
    )
