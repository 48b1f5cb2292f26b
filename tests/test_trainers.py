"""End-to-end tests for the bias, sentiment and category trainers, from CSV input to row-level predictions."""

import pytest
from pyspark.sql.functions import col

from newslens.jobs import corpus, training
from newslens.sources.tables import read_table, table_path
from newslens.sources.text_files import write_csv
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    collect_sorted_rows,
    fetch_sql_rows,
)


def assert_every_usable_row_is_predicted(
    result: training.TrainingResult, id_column: str, input_rows: list[tuple]
) -> None:
    prediction_columns = [
        model.predict("text") for model in (result.model, result.reloaded)
    ]
    rows = collect_sorted_rows(
        result.examples.select(id_column, "label", "text", "split", *prediction_columns)
    )
    assert [row[:3] for row in rows] == [row for row in input_rows if row[1] and row[2]]
    assert len({(row[2], prediction) for row in rows for prediction in row[4:]}) == len(
        {row[2] for row in rows}
    )
    assert {row[4] for row in rows} <= {row[1] for row in rows if row[3] == "train"}


def test_bias_trainer_predicts_every_valid_row(spark, any_tables, tmp_path):
    corpus.export_for_training(
        spark, table_path(any_tables, "corpus_shards"), f"{tmp_path}/corpus"
    )
    result = training.train_bias(spark, f"{tmp_path}/corpus", f"{tmp_path}/model")
    input_rows = fetch_sql_rows(
        any_tables, "SELECT row_id, bias_rating, heading FROM corpus_shards"
    )
    assert_every_usable_row_is_predicted(result, "row_id", input_rows)


def test_sentiment_trainer_predicts_every_valid_row(spark, any_tables, tmp_path):
    input_df = read_table(spark, any_tables, "sentiment_examples").select(
        "sentiment", "text", "example_id"
    )
    write_csv(input_df, f"{tmp_path}/lines", header=False)
    result = training.train_sentiment(spark, f"{tmp_path}/lines", f"{tmp_path}/model")
    assert_every_usable_row_is_predicted(
        result, "example_id", fetch_sql_rows(any_tables, "FROM sentiment_examples")
    )


def test_duplicate_texts_without_ids_are_split_independently(spark, tmp_path):
    input_rows = [("neutral", "same")] * 1000 + [
        ("positive", f"text {i}") for i in range(2000)
    ]
    write_csv(
        make_dataframe(spark, "label string, text string", input_rows),
        f"{tmp_path}/lines",
        header=False,
    )
    examples_df = training.train_sentiment(
        spark, f"{tmp_path}/lines", f"{tmp_path}/model"
    ).examples
    assert_rows_equal(examples_df.drop("split"), input_rows)
    assert 70 < examples_df.where("text = 'same' AND split = 'test'").count() < 130


@pytest.mark.parametrize("most_numbers", [10**6, 300])
def test_category_trainer_with_encoder_below_and_above_size_limit(
    spark, odd_tables, tmp_path, monkeypatch, most_numbers
):
    monkeypatch.setattr("newslens.models.encoder.MAX_TABLE_NUMBERS", most_numbers)
    for split in ("train", "test"):
        split_df = read_table(spark, odd_tables, "category_examples").where(
            col("split") == split
        )
        write_csv(split_df.select("label", "text", "example_id"), f"{tmp_path}/{split}")
    paths = [
        f"{tmp_path}/train",
        f"{tmp_path}/test",
        table_path(odd_tables, "encoder_vocab"),
        f"{tmp_path}/model",
    ]
    rows = collect_sorted_rows(
        training.train_category(spark, *paths).select(
            "example_id", "label", "label_id", "prediction"
        )
    )
    valid_train_sql = (
        "FROM category_examples WHERE split = 'train' AND label <> '' AND text <> ''"
    )
    label_to_id = {
        label: label_id
        for label_id, (label,) in enumerate(
            fetch_sql_rows(odd_tables, f"SELECT DISTINCT label {valid_train_sql}")
        )
    }
    test_rows = fetch_sql_rows(
        odd_tables,
        "SELECT example_id, label, text FROM category_examples WHERE split = 'test'",
    )
    for (*actual, prediction), (example_id, label, text) in zip(
        rows, test_rows, strict=True
    ):
        assert actual == [example_id, label or None, label_to_id.get(label)]
        assert prediction in (label_to_id if (text or "").strip() else ["General"])


def test_numeric_labels_are_preserved_as_strings(spark, small_tables, tmp_path):
    (tmp_path / "lines.csv").write_text(
        "label,text\n01,vaccine study\n1,budget plan\n1.10,playoff deal\n"
    )
    paths = [f"{tmp_path}/lines.csv"] * 2 + [
        table_path(small_tables, "encoder_vocab"),
        f"{tmp_path}/model",
    ]
    predictions_df = training.train_category(spark, *paths).select(
        "label", "label_id", "prediction"
    )
    assert_rows_equal(
        predictions_df, [("01", 0, "01"), ("1", 1, "1"), ("1.10", 2, "1.10")]
    )
