"""End-to-end tests for file-based batch jobs, run through both the Python API and the CLI."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newslens import cli
from newslens.jobs import corpus, training
from newslens.models.classifier import TextClassifier
from newslens.models.encoder import Encoder
from newslens.plans import catalog, enrichment
from newslens.plans import training as training_queries
from newslens.sources.tables import read_table
from newslens.sources.text_files import PIPE, read_csv, write_csv
from newslens.streaming.index import read_index
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    compute_accuracy_gain_over_baseline,
    append_parquet_file,
    collect_sorted_rows,
    fetch_sql_rows,
)


def run_command(name: str, **options) -> None:
    cli.main(
        [
            *name.split(),
            *[
                f"--{option.replace('_', '-')}={value}"
                for option, value in options.items()
            ],
        ]
    )


@pytest.fixture(scope="module")
def models(spark, tables, tmp_path_factory):
    """Train all three models through the CLI on CSV files without IDs and return their directory."""
    csv_dir = tmp_path_factory.mktemp("files")
    models_dir = tmp_path_factory.mktemp("models")
    write_csv(
        read_table(spark, tables, "sentiment_examples").drop("example_id"),
        f"{csv_dir}/sentiment",
        header=False,
    )
    for split in ("train", "test"):
        examples_df = read_table(spark, tables, "category_examples").where(
            col("split") == split
        )
        write_csv(
            examples_df.select("label", "text").toDF("topic", "story"),
            f"{csv_dir}/{split}",
        )
    run_command(
        "export-corpus",
        corpus=f"{tables}/corpus_shards.parquet",
        output=csv_dir / "corpus",
    )
    run_command("train-bias", corpus=csv_dir / "corpus", model=models_dir / "bias")
    run_command(
        "train-sentiment",
        examples=csv_dir / "sentiment",
        model=models_dir / "sentiment",
    )
    encoder_path = f"{tables}/encoder_vocab.parquet"
    split_paths = {"train": csv_dir / "train", "test": csv_dir / "test"}
    run_command(
        "train-category",
        **split_paths,
        encoder=encoder_path,
        model=models_dir / "category",
    )
    return models_dir


@pytest.mark.parametrize("task", ["bias", "sentiment"])
def test_training_log_shows_model_beats_majority_baseline(models, task):
    log = json.loads((models / task / training.LOG_FILE).read_text())
    test_class_counts = [
        row["examples"] for row in log["class_counts"] if row["split"] == "test"
    ]
    assert test_class_counts == sorted(test_class_counts, reverse=True)
    assert sum(test_class_counts) == pytest.approx(log["examples"] / 10, rel=0.4)
    assert log["test_report"] == log["test_report_after_reload"]
    weighted_avg = log["test_report"][-1]
    assert weighted_avg["support"] == sum(test_class_counts)
    assert weighted_avg["recall"] > test_class_counts[0] / sum(test_class_counts) + 0.2


def test_category_model_is_saved_with_labels_and_learning_curve(spark, models):
    log = json.loads((models / "category" / training.LOG_FILE).read_text())
    assert set(log["rows"]) == {"train", "test"}
    assert [epoch["epoch"] for epoch in log["epochs"]] == [0, 1, 2, 3]
    assert log["epochs"][-1]["test_accuracy"] > 0.5
    model = TextClassifier.load(spark, str(models / "category"))
    assert model.labels == [
        "Business",
        "Culture",
        "Health",
        "Politics",
        "Science",
        "Sports",
    ]
    assert model.max_tokens == 512


def test_raw_feeds_to_index_search_end_to_end(
    spark, small_tables, models, tmp_path, capsys
):
    feed_paths = {
        "responses": f"{small_tables}/feed_responses.parquet",
        "posts": f"{small_tables}/forum_posts.parquet",
    }
    run_command(
        "collect", **feed_paths, output=tmp_path / "news", checkpoint=tmp_path / "a"
    )
    run_command(
        "enrich",
        topic=tmp_path / "news",
        models=models,
        output=tmp_path / "done",
        checkpoint=tmp_path / "b",
    )
    run_command(
        "index --echo",
        topic=tmp_path / "done",
        output=tmp_path / "index",
        checkpoint=tmp_path / "c",
    )
    indexed_df = read_index(spark, str(tmp_path / "index")).where("kind = 'headline'")
    assert_rows_equal(
        indexed_df.select("source", "heading"),
        fetch_sql_rows(small_tables, "SELECT * FROM collected"),
    )
    run_command("search", table=tmp_path / "index", queries="PLAN", results=3)
    assert capsys.readouterr().out.count("|PLAN ") == 3


def test_cli_runs_named_query(spark, small_tables, tmp_path):
    run_command("query class_balance", data=small_tables, output=tmp_path / "result")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        training_queries.class_balance(spark, small_tables),
    )


@pytest.mark.parametrize("job", ["", *cli.JOBS])
def test_cli_prints_help_for_every_job(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*job.split(), "--help"])
    assert "usage: newslens" in capsys.readouterr().out


def test_enrich_news_stream_labels_messages_and_counts_entity_words(spark, any_tables):
    result_df = enrichment.enrich_news_stream(spark, any_tables)
    counts_df = result_df.where("kind = 'count'")
    headlines_df = result_df.where("kind = 'headline'")
    assert_rows_equal(
        counts_df.select("word", "count"),
        run_duckdb_query(
            any_tables, catalog.load_sql_statements()["entity_word_count"]
        ),
    )
    assert_rows_equal(
        headlines_df.select("source", "heading"),
        fetch_sql_rows(any_tables, "SELECT source, text FROM messages"),
    )
    labelled_rows = collect_sorted_rows(
        headlines_df.select(
            "heading", "sentiment", "category", "bias_rating"
        ).distinct()
    )
    assert len(labelled_rows) == len({heading for heading, *_ in labelled_rows})
    training_labels_sql = "SELECT task, label FROM examples WHERE label <> '' AND split IS DISTINCT FROM 'test'"
    training_labels = set(fetch_sql_rows(any_tables, training_labels_sql))
    for heading, sentiment, category, rating in labelled_rows:
        if (heading or "").strip():
            assert {
                ("sentiment", *sentiment),
                ("category", category),
                ("bias", *rating),
            } <= training_labels
        else:
            assert (sentiment, category, rating) == ([], "General", [])


def test_csv_shards_are_merged_cleaned_and_exported_for_training(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        ',date,heading,text\n0,"June 30th, 2020"," ","a|b\n""c"""\n1,2020-01-01,,x\n'
    )
    (tmp_path / "2.csv").write_text(
        "heading,date,tags\nlate,2020-07-01,[]\nbad,junk,[]\n" + "kept,7/4/2019,\n" * 2
    )
    shard_paths = map(str, tmp_path.glob("*.csv"))
    cli.main(
        [
            "clean-corpus",
            "--cutoff=2020-07-01",
            f"--output={tmp_path}/out",
            "--shards",
            *shard_paths,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/merged").count() == 6
    corpus.export_for_training(spark, f"{tmp_path}/out/clean", f"{tmp_path}/training")
    exported_df = read_csv(spark, f"{tmp_path}/training", sep=PIPE)
    assert exported_df.columns == ["date", "heading", "text", "tags"]
    assert_rows_equal(
        exported_df,
        [
            ("2020-06-30", " ", 'a|b\n"c"', None),
            *[("2019-07-04", "kept", None, None)] * 2,
        ],
    )


def test_load_shards_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    for batch_index, shard_ids in enumerate(["40", "1, 5", "2, 40", "40"]):
        input_path = append_parquet_file(
            tmp_path / f"in-{batch_index}",
            run_duckdb_query(
                odd_tables, f"FROM corpus_shards WHERE shard_id IN ({shard_ids})"
            ),
        )
        table = corpus.load_shards(spark, input_path, str(tmp_path / "out"))
    assert_rows_equal(
        table.read().drop("shard_id"),
        run_duckdb_query(odd_tables, catalog.load_sql_statements()["corpus_upsert"]),
    )
    missing_key_rows = fetch_sql_rows(
        odd_tables,
        "SELECT row_id FROM corpus_shards WHERE (title <> '' AND url <> '') IS NOT TRUE",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/set_aside").select("row_id"),
        missing_key_rows,
    )


def test_training_resumes_from_checkpoint_with_same_learning_curve(
    spark, tables, tmp_path
):
    encoder = Encoder.of(read_table(spark, tables, "encoder_vocab"))
    examples_df = read_table(spark, tables, "category_examples").repartition(5)
    training.train_category_head(examples_df, encoder, str(tmp_path), epochs=1)
    checkpoint_mtime = (tmp_path / "epoch-0001.json").stat().st_mtime_ns
    epoch_metrics = [
        epoch.figures()
        for epoch in training.train_category_head(
            examples_df, encoder, str(tmp_path), epochs=3
        )
    ]
    assert (tmp_path / "epoch-0001.json").stat().st_mtime_ns == checkpoint_mtime
    assert_rows_equal(
        training_queries.category_head_epochs(spark, tables),
        [tuple(epoch.values()) for epoch in epoch_metrics],
    )
    losses = [epoch["train_loss"] for epoch in epoch_metrics]
    assert losses == sorted(set(losses), reverse=True)
    count_sql_prefix = "SELECT count(*) FROM category_examples JOIN text_vectors USING (text) WHERE label <> '' AND split ="
    test_class_counts = [
        count
        for (count,) in fetch_sql_rows(
            tables, f"{count_sql_prefix} 'test' GROUP BY label"
        )
    ]
    assert [(epoch_metrics[-1]["train_rows"],)] == fetch_sql_rows(
        tables, f"{count_sql_prefix} 'train'"
    ) and epoch_metrics[-1]["test_rows"] == sum(test_class_counts)
    assert (
        epoch_metrics[-1]["test_accuracy"]
        > max(test_class_counts) / sum(test_class_counts) + 0.2
    )


def test_pages_to_bias_model_trains_and_skips_completed_stages(spark, tables, tmp_path):
    predictions_df = training.pages_to_bias_model(
        spark, f"{tables}/story_pages.parquet", str(tmp_path)
    )
    assert (
        compute_accuracy_gain_over_baseline(
            predictions_df.where("split = 'test'").toPandas()
        )
        > 0.2
    )
    assert spark.read.parquet(f"{tmp_path}/clean").agg(F.max("date")).first()[0] < date(
        2024, 7, 1
    )
    original_mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")}
    resumed_df = training.pages_to_bias_model(
        spark, f"{tmp_path}/pages-that-are-gone", str(tmp_path)
    )
    assert {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")
    } == original_mtimes
    expected_df = training_queries.pages_to_bias_model(spark, tables)
    assert_rows_equal(
        resumed_df.withColumnRenamed("text", "heading").select(expected_df.columns),
        expected_df,
    )


def test_bias_model_generalizes_to_unseen_outlets(spark, tables):
    predictions_pdf = training_queries.bias_model_unseen_outlets(
        spark, tables
    ).toPandas()
    non_empty_filter = "heading <> '' AND source <> '' AND bias_rating <> ''"
    valid_row_ids = fetch_sql_rows(
        tables, f"SELECT row_id FROM corpus_shards WHERE {non_empty_filter}"
    )
    assert [(row_id,) for row_id in sorted(predictions_pdf.row_id)] == valid_row_ids
    assert (
        set(predictions_pdf.fold) == set(range(5))
        and predictions_pdf.groupby("source").fold.nunique().max() == 1
    )
    assert compute_accuracy_gain_over_baseline(predictions_pdf) > 0.2
    _, fold_metrics = training.cross_validate_by_outlet(
        read_table(spark, tables, "corpus_shards").repartition(5)
    )
    assert [fold["accuracy"] for fold in fold_metrics] == (
        predictions_pdf.label == predictions_pdf.prediction
    ).groupby(predictions_pdf.fold).mean().tolist()
