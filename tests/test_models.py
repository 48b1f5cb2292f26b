"""Test encoders, classifiers, clustering and taggers against brute-force references or known results."""

import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql.functions import col, exists, lower

from newslens.functions.text import words
from newslens.models import evaluation, kmeans, naive_bayes, neighbours, tagger
from newslens.models.classifier import TextClassifier
from newslens.models.encoder import tokenize_batch, with_embedding
from newslens.models.word_vectors import SPECIAL_TOKENS, train_word_vectors
from newslens.operators.datasets import drop_missing, train_test_split
from newslens.plans import inputs
from newslens.sources.tables import read_table
from tests.odd_tables import TEXTS
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    compute_accuracy_gain_over_baseline,
    collect_sorted_rows,
)

EXAMPLES_SCHEMA = "label string, text string"
HEADING_VECTORS_SQL = (
    "SELECT heading, embedding FROM corpus JOIN text_vectors v ON v.text = heading"
)


def test_arrow_tokenizer_matches_spark_tokenizer(spark):
    df = make_dataframe(
        spark,
        "text string",
        [(text,) for text in [*TEXTS, "?", "a\x00b_c ²½ İ", " ΟΔΟΣ. "]],
    )
    lowercase_texts, expected = (
        df.select(lower("text"), words("text")).toArrow().columns
    )
    assert [
        tokens or []
        for tokens in tokenize_batch(lowercase_texts.combine_chunks()).to_pylist()
    ] == expected.to_pylist()


def test_naive_bayes_matches_mllib(spark, tables):
    examples_df = drop_missing(inputs.examples(spark, tables, "sentiment")).withColumn(
        "words", words("text")
    )
    stages = [
        CountVectorizer(inputCol="words", outputCol="features"),
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ),
        NaiveBayes(labelCol="class", predictionCol="best_index"),
    ]
    expected_df = Pipeline(stages=stages).fit(examples_df).transform(examples_df)
    scored_df = naive_bayes.fit(examples_df, features=2**32).with_scores(
        examples_df, "text", ""
    )
    assert_rows_equal(
        scored_df.select("example_id", "best_index"),
        expected_df.select("example_id", "best_index"),
    )


def test_naive_bayes_is_robust_to_heavily_duplicated_text(spark, tables):
    examples_df = train_test_split(
        drop_missing(inputs.examples(spark, tables, "sentiment")), ["example_id"]
    )
    train_df, test_df = (
        examples_df.where(col("split") == split).select("label", "text")
        for split in ("train", "test")
    )
    duplicates_df = make_dataframe(
        spark,
        EXAMPLES_SCHEMA,
        [("neutral", "As the officials wait, the plan is on hold")]
        * (train_df.count() // 2),
    )
    baseline_model = naive_bayes.fit(train_df)
    model_with_duplicates = naive_bayes.fit(train_df.union(duplicates_df))
    gains = [
        compute_accuracy_gain_over_baseline(model.with_prediction(test_df).toPandas())
        for model in (baseline_model, model_with_duplicates)
    ]
    assert gains[1] == pytest.approx(gains[0], abs=0.05)
    assert (
        model_with_duplicates.with_prediction(duplicates_df).first().prediction
        == "neutral"
    )


@pytest.mark.parametrize("texts", [("alba wins", "brill", "brill"), ("?", "!", " ")])
def test_classifier_save_and_load_preserves_predictions(spark, tmp_path, texts):
    model = naive_bayes.fit(
        make_dataframe(spark, EXAMPLES_SCHEMA, zip(["a.`b", "É", "É"], texts))
    )
    model.save(spark, str(tmp_path))
    test_df = make_dataframe(
        spark, "text string", [("ALBA wins",), ("unknown",), (None,)]
    )
    reloaded_scores_df = TextClassifier.load(spark, str(tmp_path)).with_scores(
        test_df, "text", ""
    )
    assert_rows_equal(reloaded_scores_df, model.with_scores(test_df, "text", ""))
    assert reloaded_scores_df.where("text = 'unknown'").first().prediction == "É"


def test_duplicate_weight_is_configurable(spark):
    df = make_dataframe(spark, EXAMPLES_SCHEMA, [("a", "x y")] * 90 + [("b", "x")] * 10)
    for copies_share, expected_weight in ((1, 90), (0.2, 20), (0.01, 1)):
        scores = naive_bayes.fit(
            df.union(make_dataframe(spark, EXAMPLES_SCHEMA, [("a", "z")])),
            copies_share=copies_share,
        ).word_scores.vectors
        assert np.exp(np.ptp(scores[:, 0])) == pytest.approx(
            (expected_weight + 1) / 2, rel=0.01
        )


def test_naive_bayes_fits_rare_words_and_many_labels_in_two_scans(spark):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    df = make_dataframe(
        spark, EXAMPLES_SCHEMA, [(f"label {n}", f"rare{n} common") for n in range(200)]
    )
    model = naive_bayes.fit(df.mapInArrow(count_scanned_rows, df.schema))
    assert scanned_rows.value == 2 * 200
    assert model.with_prediction(df).where("prediction = label").count() == 200
    assert len(naive_bayes.fit(df, features=8).word_scores.words) == 8


def test_naive_bayes_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="no labelled examples"):
        naive_bayes.fit(make_dataframe(spark, EXAMPLES_SCHEMA, []))


def test_cross_val_predict_does_not_leak_held_out_fold(spark):
    df = make_dataframe(
        spark, f"fold int, {EXAMPLES_SCHEMA}", [(0, "x", "same"), (1, "y", "same")]
    )
    assert_rows_equal(
        naive_bayes.cross_val_predict(df, 3).select("fold", "prediction"),
        [(0, "y"), (1, "x")],
    )
    assert_rows_equal(
        naive_bayes.cross_val_predict(df.where("fold = 0"), 3).select(
            "fold", "prediction"
        ),
        [(0, None)],
    )


def test_classification_report_matches_hand_computed_metrics(spark):
    predictions_df = make_dataframe(
        spark, "label string, prediction string", zip("aabc", "abbb")
    )
    assert_rows_equal(
        evaluation.classification_report(predictions_df),
        [
            ("class", "a", 1.0, 0.5, 2 / 3, 2),
            ("class", "b", 1 / 3, 1.0, 0.5, 1),
            ("class", "c", 0.0, 0.0, 0.0, 1),
            ("macro", "", 4 / 9, 0.5, 7 / 18, 4),
            ("weighted", "", 7 / 12, 0.5, 11 / 24, 4),
        ],
    )
    assert_rows_equal(evaluation.accuracy(predictions_df), [(4, 2, 0.5, 0.5)])


def test_classification_report_returns_zero_averages_for_empty_input(spark):
    report_df = evaluation.classification_report(
        make_dataframe(spark, "label string, prediction string", [])
    )
    assert_rows_equal(
        report_df, [(kind, "", 0.0, 0.0, 0.0, 0) for kind in ("macro", "weighted")]
    )


def compute_reference_wordpieces(text: str, vocabulary: dict[str, int]) -> list[str]:
    normalized_text = regex.sub(
        r"\p{Mn}", "", unicodedata.normalize("NFD", text.lower())
    )
    wordpieces = []
    for word in regex.findall(r"[\p{L}\p{N}]+|\P{White_Space}", normalized_text):
        subwords, remainder = [], word if len(word) <= 100 else None
        while remainder:
            matching_prefixes = [
                remainder[:end]
                for end in range(1, len(remainder) + 1)
                if "##" * bool(subwords) + remainder[:end] in vocabulary
            ]
            if not matching_prefixes:
                subwords = []
                break
            subwords, remainder = subwords + [
                "##" * bool(subwords) + matching_prefixes[-1]
            ], remainder.removeprefix(matching_prefixes[-1])
        wordpieces += subwords or ["[UNK]"]
    return wordpieces


def test_kmeans_separates_distinct_vectors_when_one_dominates(spark):
    df = spark.range(50_000).selectExpr(
        "array(double(if(id < 12, id, 0)), 1D) AS embedding"
    )
    for k in (12, 20):
        assert_rows_equal(
            kmeans.fit_kmeans(df, k)[0].selectExpr(
                "count(DISTINCT cluster)", "max(distance)"
            ),
            [(12, 0.0)],
        )


def assert_approximate_nearest_neighbors(
    matches: list[tuple], queries: dict, targets: dict
) -> None:
    def normalize(vector):
        return np.array(vector) / np.linalg.norm(vector)

    assert sorted(text for text, *_ in matches) == sorted(queries)
    target_matrix = np.array([normalize(vector) for vector in targets.values()])
    near_optimal_count = 0
    for text, match, similarity in matches:
        assert similarity == pytest.approx(
            normalize(queries[text]) @ normalize(targets[match])
        )
        near_optimal_count += (
            similarity >= (target_matrix @ normalize(queries[text])).max() - 0.02
        )
    assert near_optimal_count >= 0.9 * len(matches)


@pytest.mark.parametrize("cell_rows", [16, neighbours.CELL_ROWS])
def test_nearest_neighbours_on_random_vectors_with_skewed_cell(
    spark, monkeypatch, cell_rows
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 150)
    vectors = np.random.default_rng(0).standard_normal((1800, 16))
    vectors[::3] = 1 + vectors[::3] / 1000
    queries, targets = (
        {str(n): vectors[n].tolist() for n in range(offset, 1800, 2)}
        for offset in (0, 1)
    )
    queries_df, targets_df = (
        make_dataframe(
            spark, "text string, embedding array<double>", embeddings.items()
        )
        for embeddings in (queries, targets)
    )
    assert_approximate_nearest_neighbors(
        collect_sorted_rows(neighbours.find_nearest_neighbours(queries_df, targets_df)),
        queries,
        targets,
    )
    assert_rows_equal(
        neighbours.find_nearest_neighbours(queries_df, targets_df.limit(0)), []
    )


def test_every_query_finds_a_match_when_all_targets_tie(spark):
    df = spark.range(1, 900).selectExpr(
        "string(id) AS text", "array(double(id), 0D) AS embedding"
    )
    assert (
        neighbours.find_nearest_neighbours(df, df).where("similarity = 1").count()
        == 899
    )


def generate_random_vectors(spark, seed: int, count: int = 600):
    vectors = np.random.default_rng(seed).standard_normal((count, 16)).tolist()
    return make_dataframe(
        spark,
        "text string, embedding array<double>",
        [(str(n), vector) for n, vector in enumerate(vectors)],
    )


def test_wide_beam_does_not_replicate_queries_per_probed_cell(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 8)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    queries_df = generate_random_vectors(spark, 1)
    targets_df = generate_random_vectors(spark, 2)
    result_df = neighbours.find_nearest_neighbours(
        queries_df, targets_df, slack=1e-9, recall=1.0
    )
    assert_approximate_nearest_neighbors(
        result_df.collect(),
        dict(collect_sorted_rows(queries_df)),
        dict(collect_sorted_rows(targets_df)),
    )
    result_df.explain("formatted")
    shuffled_row_counts = regex.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffled_row_counts)) <= 6 * queries_df.count()


def test_nearest_neighbours_are_independent_of_index_partitioning(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 16)
    queries_df = generate_random_vectors(spark, 1)
    targets_df = generate_random_vectors(spark, 2)
    expected = collect_sorted_rows(
        neighbours.find_nearest_neighbours(queries_df, targets_df, recall=0.8)
    )
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_NUMBERS", 0)
    monkeypatch.setattr(neighbours, "TILE_ROWS", 60)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    assert_rows_equal(
        neighbours.find_nearest_neighbours(queries_df, targets_df, recall=0.8), expected
    )


def test_words_in_similar_contexts_have_closest_vectors(spark):
    topics = [
        (
            ["striker", "keeper", "winger"],
            ["kicks", "heads", "passes"],
            ["ball", "goal", "corner"],
        ),
        (
            ["senator", "mayor", "governor"],
            ["signs", "vetoes", "drafts"],
            ["bill", "budget", "law"],
        ),
    ]
    rng = random.Random(0)
    sentences = [(" ".join(map(rng.choice, rng.choice(topics))),) for _ in range(600)]
    texts_df = make_dataframe(
        spark, "text string", [*sentences, (None,), ("",), ("rare",)]
    )
    vocabulary_df = train_word_vectors(texts_df, width=8)
    assert vocabulary_df.dtypes == [
        ("token", "string"),
        ("token_id", "bigint"),
        ("vector", "array<float>"),
    ]
    rows = collect_sorted_rows(vocabulary_df)
    assert sorted(token_id for _, token_id, _ in rows) == list(
        range(len(SPECIAL_TOKENS) + 18)
    )
    vectors = {token: np.array(vector) for token, _, vector in rows}
    for similar_words in (group for topic in topics for group in topic):
        assert set(
            sorted(
                vectors, key=lambda token: -vectors[token] @ vectors[similar_words[0]]
            )[:3]
        ) == set(similar_words)
    assert (
        with_embedding(texts_df, "text", vocabulary_df).where("known_words = 3").count()
        == 600
    )


def test_words_with_rare_or_no_context_get_nonzero_vectors(spark):
    pairs_df = spark.range(18_000).selectExpr(
        "concat('a', id DIV 3, ' b', id DIV 3) AS text"
    )
    sparse_context_df = make_dataframe(
        spark,
        "text string",
        [(text,) for n in range(3) for text in (f"shy once{n}", "alone")],
    )
    vectors_df = train_word_vectors(pairs_df.union(sparse_context_df), width=8).where(
        exists("vector", lambda x: x != 0)
    )
    assert (
        vectors_df.count() == 12_002
        and vectors_df.where("token IN ('shy', 'alone')").count() == 2
    )


def test_tag_entities_accepts_custom_iob_tagger(spark):
    tags = ["B-PERSON", "I-PERSON", "B-PERSON", "O", "I-GPE", "B-DATE"]
    texts_df = make_dataframe(spark, "text string", [("ada brill ben in corvo today",)])
    tagged_df = tagger.tag_entities(
        texts_df, lambda: tagger.make_batch_tagger(lambda tokens: tags)
    )
    assert_rows_equal(
        tagged_df.drop("text"),
        [(["ada brill", "ben", "corvo"], ["ada brill", "ben"], ["corvo"], [])],
    )


def test_entity_spans_do_not_cross_text_boundaries(spark):
    texts_df = make_dataframe(
        spark, "text string", [("ada brill",), ("",), ("ben",)]
    ).coalesce(1)
    inside_only_tagger = tagger.make_batch_tagger(
        lambda tokens: ["I-PER"] * len(tokens)
    )
    assert_rows_equal(
        texts_df.select(tagger.tagged_entities("text", lambda: inside_only_tagger)),
        [(["ada brill"],), ([],), (["ben"],)],
    )
