"""Queries for preparing labelled data and for training and evaluating classifiers."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, concat, lit, sqrt

from newslens.functions.columns import with_pushdown_barrier
from newslens.jobs import language, training
from newslens.models import evaluation
from newslens.models.classifier import TASKS, load_pretrained_classifiers
from newslens.models.encoder import Encoder
from newslens.models.labelling import FALLBACK_CATEGORY
from newslens.operators import datasets
from newslens.plans import inputs
from newslens.sources.tables import read_table, table_path
from newslens.sources.workspace import save_table, create_work_folder


def _predict_with_supplied_model(
    spark: SparkSession, data_dir: str, task: str
) -> DataFrame:
    """Return ``label`` and ``prediction`` for a task's labelled examples with at least one in-vocabulary word."""
    prediction = load_pretrained_classifiers(spark, data_dir)[task].predict("text")
    examples_df = datasets.drop_missing(inputs.examples(spark, data_dir, task))
    return examples_df.select(
        "label", with_pushdown_barrier(prediction).alias("prediction")
    ).dropna()


def dataset_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 sentiment examples, with long texts truncated."""
    return datasets.preview(
        read_table(spark, data_dir, "sentiment_examples"), "example_id"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and class counts of each training and test dataset, ranking labels by descending frequency."""
    dataset_names = {
        "bias": lit("bias"),
        "sentiment": lit("sentiment"),
        "category": concat(lit("category_"), "split"),
    }
    dataset_dfs = [
        inputs.examples(spark, data_dir, task, spread=False).select(
            name.alias("dataset"), "label", "text"
        )
        for task, name in dataset_names.items()
    ]
    return datasets.compute_class_balance(
        datasets.drop_missing(reduce(DataFrame.union, dataset_dfs)), "dataset"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sentiment examples 90/10, deterministically across runs and clusters."""
    examples_df = read_table(spark, data_dir, "sentiment_examples").select(
        "example_id", "sentiment"
    )
    return datasets.train_test_split(examples_df, ["example_id"])


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each category example a reproducible random position within its split."""
    examples_df = read_table(spark, data_dir, "category_examples").select(
        "example_id", "split"
    )
    return datasets.seeded_shuffle(examples_df, "example_id")


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category model's label-to-ID dictionary from the training split."""
    examples_df = read_table(spark, data_dir, "category_examples")
    return datasets.build_label_dictionary(
        examples_df.where(col("split") == datasets.TRAIN)
    )


def encode_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the category examples' labels as IDs, using the saved dictionary of training labels."""
    examples_df = read_table(spark, data_dir, "category_examples")
    dictionary_df = save_table(
        label_dictionary(spark, data_dir),
        f"{create_work_folder(spark, 'labels')}/dictionary",
    )
    return datasets.encode_labels(examples_df, dictionary_df).select(
        "example_id", "split", "label_id", "text"
    )


def pages_to_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bias model on the valid cards of the fetched story pages and return each card's split and prediction."""
    cards_df = training.pages_to_bias_model(
        spark, table_path(data_dir, "story_pages"), create_work_folder(spark, "bias")
    )
    return cards_df.select(
        "page_id",
        "card_no",
        col("text").alias("heading"),
        "label",
        "split",
        "prediction",
    )


def bias_model_unseen_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rated heading with cross-validation grouped by outlet, to separate bias from outlet style."""
    predictions_df, _ = training.cross_validate_by_outlet(
        read_table(spark, data_dir, "corpus_shards", spread=True)
    )
    return predictions_df.select("row_id", "source", "label", "fold", "prediction")


def category_head_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category head's training loss and test accuracy before training and after each of 3 epochs."""
    encoder = Encoder.of(read_table(spark, data_dir, "encoder_vocab"))
    examples_df = read_table(spark, data_dir, "category_examples", spread=True)
    history = training.train_category_head(
        examples_df, encoder, create_work_folder(spark, "epochs")
    )
    schema = "epoch int, train_rows bigint, test_rows bigint, train_loss double, test_accuracy double"
    return spark.createDataFrame(
        pa.Table.from_pylist([epoch.figures() for epoch in history]), schema
    )


def train_encoder_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the bias and sentiment classifiers and return each valid example's split, embedding norm and prediction."""
    networks_path = table_path(data_dir, "supplied_networks")
    models_dir = create_work_folder(spark, "models")
    l2_norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x))
    id_cols = {"bias": "row_id", "sentiment": "example_id"}
    prediction_dfs = [
        result.examples.select(
            lit(task),
            id_cols[task],
            "label",
            "split",
            l2_norm,
            result.model.predict_from("embedding"),
        )
        for task, result in training.train_encoder_classifiers(
            spark, data_dir, networks_path, models_dir
        ).items()
    ]
    return reduce(DataFrame.union, prediction_dfs).toDF(
        "task", "id", "label", "split", "vector_norm", "prediction"
    )


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full text of each category example with the pretrained neural classifier."""
    examples_path = table_path(data_dir, "category_examples")
    networks_path = table_path(data_dir, "supplied_networks")
    output_path = f"{create_work_folder(spark, 'scores')}/examples"
    scored_df = language.categorize_table(
        spark, examples_path, networks_path, output_path, whole_texts=True
    )
    return scored_df.select("example_id", "text", "label", "prediction")


def batch_score_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pretrained category model's class scores and predicted label for each category example."""
    model = load_pretrained_classifiers(spark, data_dir)["category"]
    scored_df = model.with_scores(
        read_table(spark, data_dir, "category_examples", spread=True),
        "text",
        FALLBACK_CATEGORY,
    )
    return scored_df.select("example_id", "label", "scores", "best_index", "prediction")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pretrained sentiment model's precision, recall, F1 and support per class, with their averages."""
    return evaluation.classification_report(
        _predict_with_supplied_model(spark, data_dir, "sentiment")
    )


def bias_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the pretrained bias model."""
    return evaluation.confusion_matrix(
        _predict_with_supplied_model(spark, data_dir, "bias")
    )


def supplied_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pretrained model's accuracy with the majority-class baseline."""
    models = load_pretrained_classifiers(spark, data_dir)
    examples_by_task = {
        task: datasets.drop_missing(inputs.examples(spark, data_dir, task))
        for task in TASKS
    }
    examples_by_task["category"] = examples_by_task["category"].where(
        col("split") == datasets.TEST
    )
    prediction_dfs = [
        models[task]
        .with_prediction(df)
        .select(lit(task).alias("task"), "label", "prediction")
        for task, df in examples_by_task.items()
    ]
    return evaluation.accuracy(reduce(DataFrame.union, prediction_dfs), "task")
