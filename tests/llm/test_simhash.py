"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

import random
import re
import string
from itertools import combinations_with_replacement

import numpy as np
import pytest
import xxhash

from newslens.llm import pigeonring, queries, simhash
from newslens.llm.pigeonring import Buckets, NearDuplicateSearch, Ring
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    write_tables,
)
from tests.support import assert_rows_equal, make_dataframe


def compute_reference_fingerprint(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(
    fingerprints: list[int], max_distance: int
) -> list[int]:
    groups = list(range(len(fingerprints)))
    for i, first in enumerate(fingerprints):
        for j, second in enumerate(fingerprints[:i]):
            if (first ^ second).bit_count() <= max_distance and groups[i] != groups[j]:
                low, high = sorted((groups[i], groups[j]))
                groups = [low if group == high else group for group in groups]
    return groups


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark, tmp_path):
    near_duplicates = [
        f"{generate_text(seed, 600)} {generate_text(edit, edit)}"
        for seed in range(4)
        for edit in range(8)
    ]
    texts = EDGE_CASE_TEXTS + near_duplicates
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    groups = compute_reference_components(fingerprints, 3)
    assert len(set(groups)) < len(set(fingerprints))
    result = queries.simhash_groups(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert_rows_equal(
        result,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", group)
            for doc_id, group in enumerate(groups)
        ],
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
@pytest.mark.parametrize("size", [0, 10**8, 10**11, 10**14])
def test_every_bit_difference_pattern_matches_a_probe_within_chain_budget(
    size, distance
):
    ring = Ring.for_size(size, distance)
    segment_masks = [ring.chain(index, 1) for index in range(ring.segments)]
    assert sum(segment_masks) == 2**64 - 1

    def probe_matches(
        start: int, mask: int, differing_segments: tuple[int, ...]
    ) -> bool:
        lengths = range(1, ring.segments + 1)
        within_budget = all(
            sum(bool(bits & ring.chain(start, n)) for bits in differing_segments)
            <= ring.budget(n)
            for n in lengths
        )
        return within_budget and not any(bits & mask for bits in differing_segments)

    probes = ring.probes()
    for differing_segments in combinations_with_replacement(segment_masks, distance):
        assert any(
            probe_matches(start, mask, differing_segments) for start, mask in probes
        )


def test_probe_key_width_scales_with_corpus_size():
    for size in (10**5, 10**8, 10**11):
        assert all(
            size / 2 ** mask.bit_count() < 256
            for _, mask in Ring.for_size(size, 3).probes()
        )


@pytest.mark.parametrize("ring", [Ring(3, 4, 1), Ring(3, 8, 5)])
def test_groups_match_brute_force_with_transitive_matches_and_skewed_buckets(
    spark, as_if_large, monkeypatch, ring
):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    monkeypatch.setattr(Ring, "for_size", lambda *_: ring)
    rng, fingerprints = random.Random(1), []
    for flippable_bits in (range(64), range(20), range(40, 64)):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(60):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(
                    1 << bit
                    for bit in rng.sample(flippable_bits, rng.choice([0, 2, 3, 3, 4]))
                )
            )
    rng.shuffle(fingerprints)
    df = make_dataframe(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(n, bits - (bits >> 63 << 64)) for n, bits in enumerate(fingerprints)],
    )
    assert_rows_equal(
        simhash.group_fingerprints(df).drop("fingerprint"),
        enumerate(compute_reference_components(fingerprints, 3)),
    )


def generate_near_duplicate_fingerprints(count: int, flip_chance: float) -> np.ndarray:
    """Generate distinct variants of one fingerprint. As with real text, some bits flip much more often than others."""
    rng = np.random.default_rng(count)
    flips = rng.random((count, 64)) < rng.uniform(0, 2 * flip_chance, 64)
    return rng.permutation(
        np.unique(np.packbits(flips, axis=1).view(np.uint64))
    ) ^ np.uint64(0xF00DFACE12345678)


def search_single_bucket(
    ring: Ring, fingerprints: np.ndarray, start: int, roots: np.ndarray
) -> NearDuplicateSearch:
    search = NearDuplicateSearch(ring, fingerprints, np.full(len(fingerprints), start))
    search.roots = roots
    search.connect(Buckets(np.arange(len(fingerprints)), np.array([len(fingerprints)])))
    return search


@pytest.mark.parametrize(
    ("distance", "flip_chance"), [(0, 0.05), (1, 0.03), (3, 0.05), (3, 0.1), (12, 0.3)]
)
def test_splitting_skewed_bucket_preserves_connected_components(
    monkeypatch, distance, flip_chance
):
    monkeypatch.setattr(pigeonring, "PAIRS_PER_SORT", 1)
    ring = Ring.for_size(0, distance)
    fingerprints = generate_near_duplicate_fingerprints(900, flip_chance)
    roots = np.arange(len(fingerprints))
    for start in range(ring.segments):
        roots = search_single_bucket(ring, fingerprints, start, roots).roots
    assert roots.tolist() == compute_reference_components(
        fingerprints.tolist(), distance
    )


def test_search_prunes_most_pairs_in_skewed_bucket():
    fingerprints = generate_near_duplicate_fingerprints(30_000, 0.1)
    search = search_single_bucket(
        Ring(3, 4, 1), fingerprints, 0, np.arange(len(fingerprints))
    )
    assert 0 < search.pairs_tested < 0.1 * len(fingerprints) ** 2 / 2


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (7, "A  b c d"),
        (None, "no id"),
        (-2, None),
        (9, ""),
        (8, "x y z"),
    ]
    docs = add_conflicting_columns(
        make_dataframe(spark, "doc_id bigint, text string", rows),
        "row",
        "copy",
        "fingerprint",
        "component_id",
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(docs),
        docs.where("doc_id IN (-2, 5, 8)").distinct(),
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(simhash.near_duplicate_groups(documents(spark, [])), [])
