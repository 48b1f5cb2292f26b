"""Test entity co-occurrence against a brute-force reference and check its shuffle volume. All texts are synthetic."""

from collections import Counter
from itertools import combinations

import pytest
import regex

from newslens.functions.text import ENTITY
from newslens.operators import entities
from tests.odd_tables import TEXTS
from tests.support import assert_rows_equal, make_dataframe, count_shuffled_rows


def make_entity_text(*entity_ids: int) -> str:
    return " and ".join(f"Name{entity_id}" for entity_id in entity_ids)


def make_headlines_df(spark, texts: list[str | None]):
    return make_dataframe(spark, "text string", [(text,) for text in texts])


def compute_reference_cooccurrence(
    texts: list[str | None], min_together: int = 2
) -> list[tuple]:
    entity_sets = [
        sorted(set(regex.findall(ENTITY, text))) for text in set(texts) - {None}
    ]
    entity_counts = Counter(entity for members in entity_sets for entity in members)
    pair_counts = Counter(
        pair for members in entity_sets for pair in combinations(members, 2)
    )
    return [
        (a, b, n, n * len(entity_sets) / (entity_counts[a] * entity_counts[b]))
        for (a, b), n in pair_counts.items()
        if n >= min_together
    ]


def test_wide_text_pairs_are_counted_with_minimal_shuffle(spark, monkeypatch):
    def materialize_spy(df, materialize=entities.materialize):
        if df.columns == ["entity_a", "entity_b", "together"]:
            shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    shuffled_row_counts = []
    monkeypatch.setattr(entities, "materialize", materialize_spy)
    texts = [make_entity_text(*range(start, start + 200)) for start in (0, 30, 60, 90)]
    expected = compute_reference_cooccurrence(texts)
    assert_rows_equal(
        entities.compute_cooccurrence(make_headlines_df(spark, texts)), expected
    )
    assert 0 < sum(shuffled_row_counts) < len(expected) / 10


def test_hot_key_detection_does_not_recompute_joins(spark, monkeypatch, capsys):
    def salted_join_spy(df, *args, salted_join=entities.salted_join):
        df.explain()
        return salted_join(df, *args)

    monkeypatch.setattr(entities, "salted_join", salted_join_spy)
    texts = [
        make_entity_text(1, 2, 3),
        make_entity_text(1, 2),
        make_entity_text(2, 3, 4),
    ]
    assert_rows_equal(
        entities.compute_cooccurrence(make_headlines_df(spark, texts)),
        compute_reference_cooccurrence(texts),
    )
    plans = capsys.readouterr().out
    assert "texts_a" in plans and "Join" not in plans


@pytest.mark.parametrize("min_together", [1, 2, 3])
def test_wide_narrow_and_edge_case_texts_match_reference(
    spark, as_if_large, min_together
):
    wide_text = make_entity_text(*range(500, 640)) + " and \U0001d400lba and Ａlba"
    hot_pair_texts = [
        make_entity_text(0, 1, entity_id) for entity_id in range(2, 700, 7)
    ]
    block_boundary_texts = [
        make_entity_text(*range(entities.BLOCK_SIZE + offset)) for offset in (0, 1)
    ]
    texts = [
        *TEXTS,
        *TEXTS,
        wide_text,
        f"{wide_text} again",
        *hot_pair_texts,
        *block_boundary_texts,
    ]
    assert_rows_equal(
        entities.compute_cooccurrence(make_headlines_df(spark, texts), min_together),
        compute_reference_cooccurrence(texts, min_together),
    )


def test_banding_is_skipped_for_mostly_narrow_texts(spark):
    texts = [
        *[make_entity_text(*range(start, start + 60)) for start in range(0, 200, 5)],
        make_entity_text(*range(270)),
        None,
        "",
    ]
    df = make_headlines_df(spark, texts)
    assert entities._choose_band_count(entities.count_entity_sets(df)) is None
    assert_rows_equal(
        entities.compute_cooccurrence(df), compute_reference_cooccurrence(texts)
    )


def test_band_count_grows_with_pair_count(spark):
    entity_sets_df = spark.range(400).selectExpr("sequence(id, id + 1999) AS members")
    assert [
        entities._choose_band_count(entity_sets_df.limit(count)) for count in (100, 400)
    ] == [20, 40]


@pytest.mark.parametrize(
    "texts",
    [[], [None], ["", "no names", "Alone"], [make_entity_text(*range(200))] * 2],
)
def test_returns_no_rows_when_distinct_texts_share_no_pair(spark, texts):
    assert_rows_equal(
        entities.compute_cooccurrence(make_headlines_df(spark, texts)), []
    )
