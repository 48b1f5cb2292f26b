"""Test row numbering, salted joins, graph algorithms, dataset splits and sketches against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, length

from newslens.jobs import history
from newslens.operators import datasets, graphs, sketches, skew
from newslens.operators.ranking import add_row_numbers
from newslens.plans import catalog, dashboard, entities, ingest, inputs, training
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_timestamp,
    run_duckdb_query,
    make_dataframe,
    append_parquet_file,
    collect_sorted_rows,
    fetch_sql_rows,
)


def test_rows_are_numbered_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 3000, numPartitions=5).selectExpr(
        "id", "nullif(id % 3, 0) AS group"
    )
    expected = [(n, n % 3 or None, 1000 - n // 3) for n in range(3000)]
    assert_rows_equal(add_row_numbers(df, [desc("id")], "group"), expected)
    assert_rows_equal(
        add_row_numbers(df.select("id"), ["id"]), [(n, n + 1) for n in range(3000)]
    )
    assert_rows_equal(add_row_numbers(df.limit(0), ["id"]), [])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    df = spark.range(300).selectExpr(
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN id END AS key", "id"
    )
    lookup_df = spark.range(100).selectExpr("id DIV 2 AS key", "id AS value")
    assert_rows_equal(
        skew.salted_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salting_splits_hot_key_into_bounded_buckets(spark):
    df = spark.range(1_200_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    bucket_sizes_df = (
        skew.SaltingPlan.of(df, ["key"])
        .scatter(df, "salt")
        .groupBy("key", "salt")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 1.1 * skew.ROWS_PER_PIECE


@pytest.mark.parametrize("broadcast_keys", [1000, 10])
def test_all_hot_keys_are_salted_regardless_of_broadcast_limit(
    spark, as_if_large, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    df = spark.range(9000).selectExpr("id % 300 AS key", "id")
    lookup_df = spark.range(300).toDF("key")
    salting_plan = skew.SaltingPlan.of(df, ["key"])
    bucket_counts_df = (
        salting_plan.scatter(df, "salt")
        .groupBy("key")
        .agg(count_distinct("salt").alias("pieces"))
    )
    assert bucket_counts_df.where("pieces > 4").count() == 300
    assert_rows_equal(salting_plan.join(df, lookup_df), df)


def test_history_is_filtered_to_batch_keys_without_shuffle(spark, as_if_large, capsys):
    history_df = spark.range(100).selectExpr("id % 10 AS key")
    batch_df = spark.range(2).toDF("key")
    matched_df = skew.touched_by(history_df, batch_df, ["key"])
    matched_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_rows_equal(matched_df, [(0,), (1,)] * 10)
    assert_rows_equal(skew.touched_by(history_df, batch_df.limit(0), ["key"]), [])


def test_grid_join_matches_regular_join(spark, as_if_large):
    left_df = spark.range(60).selectExpr("if(id < 40, id % 2, id) AS key", "id AS a")
    right_df = spark.range(60).selectExpr(
        "if(id < 20, 0, if(id < 40, 41, id - 39)) AS key", "id AS b"
    )
    assert_rows_equal(
        skew.grid_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_connected_components_on_long_chain_hub_and_cycle(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    nodes = random.Random(1).sample(range(-500, 500), 400)
    chain = nodes[:300]
    hub = nodes[300:380]
    cycle = nodes[380:]
    edges = [
        *zip(chain, chain[1:]),
        *[(hub[0], node) for node in hub],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    random.Random(2).shuffle(edges)
    expected = [
        (node, min(component))
        for component in (chain, hub, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        graphs.connected_components(make_dataframe(spark, "a bigint, b bigint", edges)),
        expected,
    )


def assert_matches_exact_pagerank(
    result_df, groups: list[tuple[list[str], int]]
) -> None:
    nodes = sorted(
        {node for members, _ in groups if len(members) > 1 for node in members}
    )
    node_to_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for members, weight in groups:
        for a, b in permutations(members, 2):
            weights[node_to_index[a], node_to_index[b]] += weight
    strengths = weights.sum(axis=0)
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / strengths,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    actual_nodes, actual_strengths, actual_scores = zip(*collect_sorted_rows(result_df))
    assert (list(actual_nodes), list(actual_strengths)) == (nodes, strengths.tolist())
    np.testing.assert_allclose(actual_scores, exact_scores, rtol=1e-3)


def test_pagerank_on_star_path_and_clique(spark, as_if_large):
    star = [(["hub", f"leaf {n}"], 1 + n % 3) for n in range(40)]
    path = [([f"stop {n}", f"stop {n + 1}"], 1) for n in range(25)]
    groups = [
        *star,
        *path,
        (["hub", *[f"member {n}" for n in range(30)]], 2),
        (["alone"], 5),
        ([], 1),
    ]
    assert_matches_exact_pagerank(
        graphs.group_pagerank(
            make_dataframe(spark, "members array<string>, weight bigint", groups)
        ),
        groups,
    )


def test_pagerank_iterations_avoid_broadcast_on_large_graph(spark, monkeypatch, capsys):
    def materialize_spy(df, materialize=graphs.materialize):
        if "score" in df.columns:
            df.explain()
        return materialize(df)

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    triangles_df = spark.range(15_000).selectExpr(
        "sequence(3 * id, 3 * id + 2) AS members", "2L AS weight"
    )
    score_stats_df = graphs.group_pagerank(triangles_df).selectExpr(
        "count(*)", "min(score)", "max(score)"
    )
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Broadcast" not in plans
    assert_rows_equal(score_stats_df, [(45_000, 1 / 45_000, 1 / 45_000)])


def test_entity_centrality_matches_exact_pagerank(spark, small_tables):
    groups = fetch_sql_rows(
        small_tables, "SELECT any_value(entities), 1 FROM messages GROUP BY text"
    )
    assert_matches_exact_pagerank(
        entities.entity_centrality(spark, small_tables), groups
    )


def test_train_test_split_is_unbiased_and_depends_only_on_key_and_seed(spark, tables):
    result_df = training.train_test_split(spark, tables)
    result_pdf = result_df.toPandas()
    lower_half_pdf = result_pdf[result_pdf.example_id < result_pdf.example_id.median()]
    for subset_pdf in [
        result_pdf,
        lower_half_pdf,
        *[group_pdf for _, group_pdf in result_pdf.groupby("sentiment")],
    ]:
        assert (
            abs((subset_pdf.split == "test").sum() - len(subset_pdf) / 10)
            <= 4 * math.sqrt(0.09 * len(subset_pdf)) + 1
        )
    repartitioned_df = result_df.drop("split").repartition(7)
    assert_rows_equal(
        datasets.train_test_split(repartitioned_df, ["example_id"]), result_df
    )
    assert collect_sorted_rows(
        datasets.train_test_split(repartitioned_df, ["example_id"], seed=1)
    ) != collect_sorted_rows(result_df)


def test_seeded_shuffle_randomly_permutes_each_split(spark, tables):
    result_df = training.seeded_shuffle(spark, tables)
    for _, split_pdf in result_df.toPandas().groupby("split"):
        assert sorted(split_pdf.position) == list(range(1, len(split_pdf) + 1))
        assert abs(
            split_pdf.position.corr(split_pdf.example_id.rank())
        ) <= 4 / math.sqrt(len(split_pdf))
    repartitioned_df = result_df.drop("position").repartition(7)
    assert_rows_equal(
        datasets.seeded_shuffle(repartitioned_df, "example_id"), result_df
    )
    assert collect_sorted_rows(
        datasets.seeded_shuffle(repartitioned_df, "example_id", seed=13)
    ) != collect_sorted_rows(result_df)


def test_headline_search_accepts_custom_queries_and_top_k(spark, odd_tables):
    result_df = dashboard.headline_search(
        spark, odd_tables, ["PORT, port!", "nowhere", "?", "alba"], k=2
    )
    assert_rows_equal(
        result_df.select("query", "rank"),
        [("PORT, port!", 1), ("alba", 1), ("alba", 2)],
    )


def test_delay_percentiles_are_within_rank_tolerance(spark, any_tables):
    delays_by_source = defaultdict(list)
    for source, delay in fetch_sql_rows(
        any_tables,
        """SELECT source, floor(epoch(min(fetched_at)) - epoch(published_at))::BIGINT
           FROM listed_articles WHERE is_valid AND published_at IS NOT NULL GROUP BY source, url, published_at""",
    ):
        delays_by_source[source].append(delay)
    rows = collect_sorted_rows(ingest.feed_delay_percentiles(spark, any_tables))
    assert [row[:2] for row in rows] == [
        (source, len(delays)) for source, delays in delays_by_source.items()
    ]
    for source, count, *percentiles in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            rank = math.ceil(quantile * count)
            tolerance = math.ceil(0.01 * count)
            assert (
                value
                in delays_by_source[source][
                    max(rank - tolerance - 1, 0) : rank + tolerance
                ]
            )


def test_distinct_estimates_are_close_to_exact_counts(spark, any_tables):
    exact_counts = fetch_sql_rows(
        any_tables,
        """SELECT scope, member, count(*), count(DISTINCT text)
           FROM (SELECT unnest(['source', 'day', 'all']) AS scope,
                        unnest([source, sent_at::DATE::TEXT, '']) AS member, text
                 FROM messages WHERE source IS NOT NULL AND text IS NOT NULL)
           GROUP BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted_rows(ingest.approx_distinct_headlines(spark, any_tables)),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05)


def test_distinct_sketches_have_bounded_size_and_ignore_duplicates(spark):
    messages_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS source",
        "timestamp_seconds(id % 3 * 86400) AS sent_at",
        "string(id) AS text",
    )
    sketches_df = sketches.build_distinct_sketches(messages_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 70_000
    estimates_df = sketches.estimate_distinct_counts(sketches_df)
    assert all(
        estimate == pytest.approx(count, rel=0.05)
        for _, _, count, estimate in collect_sorted_rows(estimates_df)
    )
    estimates_with_duplicates_df = sketches.estimate_distinct_counts(
        sketches.build_distinct_sketches(messages_df.union(messages_df).repartition(11))
    )
    assert_rows_equal(
        estimates_with_duplicates_df.drop("messages"), estimates_df.drop("messages")
    )


def test_approx_unseen_headlines_matches_exact_query(spark, any_tables):
    expected = run_duckdb_query(
        any_tables, catalog.load_sql_statements()["unseen_feed_headlines"]
    )
    assert_rows_equal(ingest.approx_unseen_headlines(spark, any_tables), expected)


def test_fingerprint_store_is_compact_and_supports_appends(spark, tables, tmp_path):
    store_dir = tmp_path / "memory"
    fingerprints_df = history.remember_headlines(
        spark, f"{tables}/news_messages.parquet", str(store_dir)
    )
    assert (
        sum(file.stat().st_size for file in store_dir.glob("*.parquet"))
        < 6 * fingerprints_df.count()
    )
    next_batch_path = append_parquet_file(
        tmp_path / "later",
        make_arrow_table(
            "news_messages",
            [(1, make_timestamp(), b"a_b", b"c"), (2, make_timestamp(), None, b"d")],
        ),
    )
    fingerprints_df = history.remember_headlines(spark, next_batch_path, str(store_dir))
    candidates_df = make_dataframe(
        spark, "source string, text string", [("a_b", "c"), ("a", "b_c"), ("", "d")]
    )
    published_df = (
        inputs.read_headlines(spark, tables).select("source", "text").dropna()
    )
    assert_rows_equal(
        sketches.filter_unseen_by_fingerprint(
            candidates_df.union(published_df), fingerprints_df
        ),
        [("a", "b_c"), ("", "d")],
    )


def test_frequent_word_counts_stay_within_error_bound(spark):
    rng, exact_counts, sketch = (
        random.Random(3),
        Counter(),
        sketches.FrequentWords(capacity=20),
    )
    for batch_size in (0, 3000, 1, 800, 0, 3000):
        batch_counts = Counter(
            f"w{int(rng.paretovariate(0.4))}" for _ in range(batch_size)
        )
        exact_counts += batch_counts
        sketch = sketch.add(
            make_dataframe(spark, "word string, count bigint", batch_counts.items())
        )
        assert len(sketch.counts) <= 20 and sketch.total == exact_counts.total()
        assert all(
            0 <= count - sketch.counts.get(word, 0) <= exact_counts.total() / 21
            for word, count in exact_counts.items()
        )
    reported_words = {
        word for word, *_ in collect_sorted_rows(sketch.frequent(spark, 0.1))
    }
    assert (
        reported_words
        >= {
            word
            for word, count in exact_counts.items()
            if count >= 0.1 * exact_counts.total()
        }
        != set()
    )


def test_approx_top_entity_words_finds_heavy_hitters(spark, tables):
    exact_counts = dict(
        fetch_sql_rows(tables, "SELECT word, count(*) FROM message_words GROUP BY word")
    )
    total = sum(exact_counts.values())
    rows = collect_sorted_rows(entities.approx_top_entity_words(spark, tables))
    assert {word for word, *_ in rows} >= {
        word for word, count in exact_counts.items() if count >= 0.002 * total
    }
    for word, estimate, total_words in rows:
        assert (
            total_words == total
            and exact_counts[word] >= 0.001 * total
            and abs(estimate - exact_counts[word]) <= 0.001 * total
        )
