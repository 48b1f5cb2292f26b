"""Tests that packed sequences contain every token exactly once, with no gaps and little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from newslens.llm import packing, queries
from newslens.llm.batches import batch_udf
from newslens.llm.packing_plan import plan_layouts, solve_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    crc32,
    add_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

TOKEN_IDS_SCHEMA = "doc_id bigint, ids array<int>"


def assert_contiguous(placements: list[tuple], window: int) -> None:
    """Assert that (sequence_id, offset, length) rows have no gaps or overlaps and fit within the window."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id]
        next_offsets[sequence_id] += length
    assert (
        list(next_offsets) == list(range(len(next_offsets)))
        and max(next_offsets.values()) <= window
    )


@pytest.mark.parametrize(
    ("pieces", "median", "least_fill"),
    [(300, 600, 0.98), (10**6, 600, 0.998), (10**6, 1200, 0.99)],
)
def test_plan_uses_each_chunk_once_and_meets_min_fill_ratio(pieces, median, least_fill):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(median), 0.9, pieces).astype(int)
        % 4096
        + 1
    )
    histogram = np.bincount(lengths, minlength=4097)
    solved, residual = plan_layouts(histogram)
    planned_counts = sum(
        np.bincount(layout.lengths, minlength=4097) * layout.repeats
        for layout in solved + residual
    )
    assert (planned_counts == histogram).all()
    assert all(
        sum(layout.lengths) <= 4096 and layout.repeats > 0
        for layout in solved + residual
    )
    assert all(len(layout.lengths) <= 3 for layout in solved)
    sequence_counts = [
        sum(layout.repeats for layout in layouts) for layouts in (solved, residual)
    ]
    assert sequence_counts[0] > sum(sequence_counts) / 3
    assert lengths.sum() / 4096 / sum(sequence_counts) > least_fill


@pytest.mark.parametrize("window", [1, 7, 1000])
def test_single_length_histogram_uses_minimum_sequence_count(window):
    for length in {1, window // 3 + 1, window}:
        solved, residual = plan_layouts(
            np.eye(window + 1, dtype=np.int64)[length] * 10**12
        )
        assert sum(layout.repeats for layout in solved + residual) == -(
            -(10**12) // (window // length)
        )


def test_repeat_counts_satisfy_optimality_conditions():
    combinations = np.array(
        [
            (a, b, 20 - a - b)
            for a in range(21)
            for b in range(a + 1)
            if 0 <= 20 - a - b <= b
        ]
    )
    demand = np.random.default_rng(1).integers(1, 1000, 21).astype(float)
    repeats = solve_repeats(combinations, demand)
    usage_matrix = np.array(
        [np.bincount(combination, minlength=21)[1:] for combination in combinations]
    )
    gradient = usage_matrix @ ((repeats @ usage_matrix - demand[1:]) / (demand[1:] + 1))
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-4
        and np.abs(gradient[repeats > 0]).max() < 1e-4
    )


def test_chunks_cover_all_tokens_of_edge_case_texts(spark, tmp_path, library_ids):
    docs = queries.read_table(
        spark, write_tables(tmp_path, documents=enumerate(EDGE_CASE_TEXTS)), "documents"
    )
    packed = packing.pack_pieces(queries.document_pieces(docs), keep_ids=False)
    assert packed.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert {dtype for _, dtype in packed.dtypes} == {"bigint"}
    rows, expected = collect_sorted_rows(packed), []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        ids = [*library_ids(text), 2]
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert [row[:5] for row in rows] == expected
    assert_contiguous([(row[5], row[6], row[2]) for row in rows], 4096)


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[:-1], [None]])
def test_small_corpus_is_fully_packed_within_padding_limit(
    spark, tmp_path, library_ids, texts
):
    packed = queries.packed_pieces(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert packed.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert {dtype for _, dtype in packed.dtypes} == {"bigint"}
    rows = collect_sorted_rows(packed)
    ids = [[*library_ids(text), 2] for text in texts]
    doc_offsets = Counter()
    sequence_sizes = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in rows:
        assert (start, checksum, doc_tokens) == (
            doc_offsets[doc_id],
            crc32(ids[doc_id][start:][:length]),
            len(ids[doc_id]),
        )
        doc_offsets[doc_id] += length
        sequence_sizes[sequence_id] += length
    assert doc_offsets == dict(enumerate(map(len, ids)))
    assert_contiguous([(row[5], row[6], row[2]) for row in rows], 4096)
    padding = sum(
        4096 - size for size in sequence_sizes.values() if size.bit_count() > 1
    )
    assert padding <= 0.01 * (padding + sequence_sizes.total())


def test_power_of_two_length_sequences_are_not_padded(spark):
    chunks = packing.chunk_documents(
        make_dataframe(spark, TOKEN_IDS_SCHEMA, [(1, list(range(1, 28)))]), window=16
    )
    packed = packing.pack_pieces(chunks, window=16, short_sequences=True)
    sequences = packing.assemble_sequences(
        packed, window=16, short_sequences=True
    ).select("sequence_id", "input_ids")
    assert_rows_equal(
        sequences, enumerate([list(range(1, 17)), list(range(17, 25)), [25, 26], [27]])
    )


def test_only_split_documents_are_retokenised(spark, tmp_path):
    rows = [
        *[(n, [n] * 16) for n in range(40)],
        (None, [7] * 9),
        (None, [7] * 9),
        (None, [8] * 9),
    ]
    make_dataframe(spark, TOKEN_IDS_SCHEMA, rows).write.parquet(f"{tmp_path}/docs")
    tokenised_count = spark.sparkContext.accumulator(0)
    ids = batch_udf(
        lambda batch: tokenised_count.add(len(batch)) or batch, "array<int>"
    )("ids")
    chunks = add_conflicting_columns(
        packing.chunk_documents(spark.read.parquet(f"{tmp_path}/docs"), ids, 16),
        "part",
        "identity",
    )
    packed = collect_sorted_rows(
        packing.pack_pieces(chunks, window=16, max_padding=0, keep_ids=False)
    )
    assert len(packed) == len(rows) + 1 and tokenised_count.value == len(rows) + 3
    assert_rows_equal(
        packing.pack_pieces(chunks, window=16, max_padding=0).drop("ids"), packed
    )


def test_packing_preserves_all_tokens_regardless_of_partitioning(spark, as_if_large):
    rows = [(n, [n + 1] * (5 if n % 3 == 0 else n % 41)) for n in range(120)]
    edge_case_rows = [(None, [900, None, 900]), (7, rows[7][1]), (500, None)]
    chunks = packing.chunk_documents(
        add_conflicting_columns(
            make_dataframe(spark, TOKEN_IDS_SCHEMA, rows + edge_case_rows),
            "start",
            "length",
        ),
        window=16,
    )
    chunks = add_conflicting_columns(
        chunks, "salt", "piece", "rank", "offset", "count", "_length"
    )
    packed = packing.pack_pieces(chunks, window=16, salts=4).cache()
    assert_contiguous(
        collect_sorted_rows(packed.select("sequence_id", "offset", "length")), 16
    )
    assert_rows_equal(
        packing.pack_pieces(chunks.repartition(3), window=16, salts=4), packed
    )
    sequences = [
        ids
        for (ids,) in collect_sorted_rows(
            packing.assemble_sequences(packed, window=16).select("input_ids")
        )
    ]
    assert {len(ids) for ids in sequences} == {16}
    expected_ids = [
        token_id
        for _, ids in rows + edge_case_rows
        for token_id in ids or []
        if token_id
    ]
    assert sorted(
        token_id for ids in sequences for token_id in ids if token_id
    ) == sorted(expected_ids)


def test_chunks_that_cannot_share_a_sequence_are_split_instead_of_padded(spark):
    ids_by_doc = {n: list(range(n, n + 9 + n % 2)) for n in range(100)}
    chunks = packing.chunk_documents(
        make_dataframe(spark, TOKEN_IDS_SCHEMA, ids_by_doc.items()), window=16
    )
    assert packing.pack_pieces(chunks, window=16, max_padding=1).count() == 100
    packed = collect_sorted_rows(packing.pack_pieces(chunks, window=16))
    reassembled = defaultdict(list)
    for doc_id, start, length, checksum, _, ids, *_ in packed:
        assert (start, length, checksum) == (
            len(reassembled[doc_id]),
            len(ids),
            crc32(ids),
        )
        reassembled[doc_id] += ids
    assert (
        reassembled == ids_by_doc and len({row[6] for row in packed}) <= 950 // 16 + 2
    )
    assert_contiguous([(row[6], row[7], row[2]) for row in packed], 16)
    assert_rows_equal(
        packing.pack_pieces(chunks, window=16, keep_ids=False),
        [row[:5] + row[6:] for row in packed],
    )


def test_empty_input_returns_no_rows_and_oversized_chunk_raises(spark):
    assert_rows_equal(
        packing.pack_pieces(
            packing.chunk_documents(make_dataframe(spark, TOKEN_IDS_SCHEMA, []))
        ),
        [],
    )
    with pytest.raises(ValueError, match="between 1 and 2"):
        packing.pack_pieces(
            packing.chunk_documents(
                make_dataframe(spark, TOKEN_IDS_SCHEMA, [(1, [1, 2, 3])])
            ),
            window=2,
        )
