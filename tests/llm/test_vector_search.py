"""Tests for approximate and exact inner-product search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest

from newslens.llm import exact_search, queries, vector_tiles
from newslens.llm.permutation_index import InvertedFiles, PermutationIndex
from tests.llm.corpus import read_table_rows, add_conflicting_columns, write_tables
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INTEGER_VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"
INVALID_VECTOR_ROWS = [
    (100, None),
    (200, [1.0, None]),
    (300, [math.nan, 1.0]),
    (400, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def compute_reference_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:k]
        results += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def assert_recall(
    actual: list[tuple], vectors: dict, query_ids: list[int], k: int
) -> None:
    expected = compute_reference_top_k(vectors, query_ids, k)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(np.dot(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.93 * len(expected)


def test_inverted_files_compute_footrule_distance():
    permutations = np.array(
        [np.random.default_rng(seed).permutation(12)[:5] for seed in range(30)]
    )
    ranks = np.full((30, 12), 5)
    np.put_along_axis(ranks, permutations, np.arange(5)[None], axis=1)
    assert (
        InvertedFiles(permutations, 12).footrule(permutations[3]).tolist()
        == np.abs(ranks - ranks[3]).sum(axis=1).tolist()
    )


def test_recall_on_sample_table(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    assert_recall(
        collect_sorted_rows(queries.nearest_neighbours(spark, data_dir)),
        vectors,
        sorted(vectors)[::20],
        20,
    )


@pytest.mark.parametrize(("length_spread", "shift"), [(0, 0), (0.5, 0), (0.3, 1)])
def test_recall_across_shards_with_varying_norms_and_nonzero_mean(
    spark, monkeypatch, length_spread, shift
):
    monkeypatch.setattr(vector_tiles, "SHARD_ROWS", 3000)
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (
                (rng.standard_normal((6000, 64)) + shift)
                * rng.lognormal(0, length_spread, (6000, 1))
            ).tolist()
        )
    )
    df = make_dataframe(spark, VECTORS_SCHEMA, vectors.items())
    result = PermutationIndex.build(df).search(df.where("vec_id < 20"), 20)
    assert_recall(collect_sorted_rows(result), vectors, list(range(20)), 20)


@pytest.mark.parametrize("noise", [1e-5, 0.1])
def test_recall_when_one_third_of_vectors_are_near_duplicates(spark, noise):
    values = np.random.default_rng(1).standard_normal((6000, 64))
    values[::3] = values[0] + noise * values[::3]
    vectors = dict(enumerate(values.tolist()))
    df = make_dataframe(spark, VECTORS_SCHEMA, vectors.items())
    result = PermutationIndex.build(df).search(df.where("vec_id < 21"), 20)
    assert_recall(collect_sorted_rows(result), vectors, list(range(21)), 20)


def test_approximate_search_handles_duplicate_and_edge_case_vectors(spark, as_if_large):
    vectors = {n: [1.0, 0.5] for n in range(60)} | {60: [2.0], 61: [-1.0, 0.25, 3.0]}
    df = make_dataframe(
        spark,
        VECTORS_SCHEMA,
        [
            *vectors.items(),
            (1, vectors[1]),
            (500, [0.0, 0.0]),
            (600, []),
            *INVALID_VECTOR_ROWS,
        ],
    )
    df = add_conflicting_columns(df, "nearest", "shard", "block", "score")
    result = PermutationIndex.build(df).search(
        df.where("vec_id < 2 OR vec_id >= 60"), 3
    )
    assert_rows_equal(result, compute_reference_top_k(vectors, [0, 1, 60, 61], 3))


@pytest.mark.parametrize("rows", [[], INVALID_VECTOR_ROWS, [(0, [1.0, 2.0])]])
@pytest.mark.parametrize(
    "query", [queries.nearest_neighbours, queries.highest_products]
)
def test_search_without_candidates_returns_no_rows(spark, tmp_path, query, rows):
    assert_rows_equal(query(spark, write_tables(tmp_path, embeddings=rows)), [])


def test_top_k_inner_products_match_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_rows_equal(
            queries.highest_products(spark, tables),
            connection.sql(queries.TOP_K_INNER_PRODUCTS_SQL).to_arrow_table(),
        )


@pytest.mark.parametrize(("largest", "k"), [(2, 5), (300, 1), (2**30, 4), (3, 500)])
def test_exact_search_handles_ties_zeros_duplicates_and_large_values(
    spark, monkeypatch, largest, k
):
    monkeypatch.setattr(vector_tiles, "SHARD_ROWS", 70)
    monkeypatch.setattr(vector_tiles, "BLOCK_QUERIES", 20)
    vectors = dict(
        enumerate(
            np.random.default_rng(k).integers(-largest, largest, (200, 6)).tolist(), -50
        )
    )
    vectors |= {n: vectors[0] for n in range(0, 150, 3)} | {
        5: [0] * 6,
        10: [],
        15: [1, -1],
    }
    df = make_dataframe(
        spark,
        INTEGER_VECTORS_SCHEMA,
        [
            *vectors.items(),
            (20, vectors[20]),
            (900, None),
            (905, [1, None]),
            (None, [1]),
        ],
    )
    df = add_conflicting_columns(df, "shard", "block", "rank")
    expected = compute_reference_top_k(vectors, [n for n in vectors if n % 5 == 0], k)
    assert_rows_equal(
        exact_search.top_k_inner_products(df, df.where("vec_id % 5 = 0"), k), expected
    )


def test_score_bounds_hold_and_tighten_as_sorted_lists_are_scanned():
    values = np.random.default_rng(0).integers(-100, 100, (501, 16)).astype(float)
    sorted_lists = exact_search.SortedLists(values)
    scores = values[:9] @ values.T
    bound_gap = np.inf
    while bound_gap:
        sorted_lists.read_on()
        lower, upper = sorted_lists.bounds(values[:9], np.arange(501))
        assert (
            (lower <= scores).all()
            and (scores <= upper).all()
            and (upper - lower).sum() < bound_gap
        )
        bound_gap = (upper - lower).sum()


@pytest.mark.parametrize(("filled_share", "most_read"), [(0.01, 0.05), (1, 0.999)])
def test_scan_terminates_early_once_top_k_is_final(filled_share, most_read):
    rng = np.random.default_rng(0)
    values = np.floor(256 * rng.standard_normal((4000, 32))) * (
        rng.random((4000, 32)) < filled_share
    )
    weights = np.floor(256 * rng.standard_normal((70, 32)))
    sorted_lists = exact_search.SortedLists(values)
    top_k_by_query, scan_depths = {}, []
    for query_index, row_indices in exact_search.find_top_k_rows(
        sorted_lists, weights, np.full(70, -1), 5
    ):
        top_k_by_query[query_index] = set(row_indices)
        scan_depths.append(sorted_lists.depth)
    assert top_k_by_query == dict(
        enumerate(map(set, np.argsort(-weights @ values.T, kind="stable")[:, :5]))
    )
    assert 2 * np.mean(scan_depths) < most_read * len(values)


def test_quantise_floors_values_and_drops_invalid_vectors(spark):
    df = make_dataframe(
        spark, VECTORS_SCHEMA, [(1, [0.999, -0.001, 0.0]), *INVALID_VECTOR_ROWS[:4]]
    )
    assert_rows_equal(exact_search.quantise(df), [(1, [255, -1, 0])])
