"""Jobs that train, evaluate and save the bias, sentiment and category classifiers.

A model directory is committed only once it is complete, and contains ``training_log.json`` alongside the model.
"""

import json
import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, lit, nullif, when

from newslens.functions.text import is_blank
from newslens.models import evaluation, naive_bayes
from newslens.models.classifier import TextClassifier
from newslens.models.encoder import Encoder, model_size_limit
from newslens.models.labelling import FALLBACK_CATEGORY, with_predictions
from newslens.models.naive_bayes import HOT_KEY_FRACTION, NUM_FEATURES
from newslens.models.pretrained import ENCODER, EncoderClassifier, PretrainedNetwork
from newslens.models.softmax import Epoch, train_head
from newslens.models.subwords import MAX_INPUT_LENGTH
from newslens.operators import datasets
from newslens.operators.corpus import DEFAULT_CUTOFF, clean_corpus
from newslens.operators.datasets import (
    TEST,
    TRAIN,
    as_examples,
    drop_missing,
    add_duplicate_index,
    train_test_split,
)
from newslens.operators.skew import salted_join
from newslens.session import run_concurrently
from newslens.sources import storage
from newslens.sources.tables import SCHEMAS, read_parquet, read_table
from newslens.sources.text_files import PIPE, read_csv, read_csv_inferred
from newslens.sources.workspace import collect_bounded, materialize
from newslens.streaming.runner import StreamRunConfig
from newslens.streaming.stories import scrape_stories

log = logging.getLogger(__name__)

LOG_FILE = "training_log.json"
HEAD_EPOCHS = 5


@dataclass(frozen=True)
class TrainingResult:
    """Output of a training run: the valid examples with their ``split``, the model, its reloaded copy and the log."""

    examples: DataFrame
    model: TextClassifier | EncoderClassifier
    reloaded: TextClassifier | EncoderClassifier
    log: dict


def train_classifier(
    examples: DataFrame,
    folder: str,
    features: int = NUM_FEATURES,
    copies_share: float = HOT_KEY_FRACTION,
) -> TrainingResult:
    """Fit naive Bayes on the train split of (split, label, text) rows, evaluate it on the test split, and save it."""
    usable = materialize(drop_missing(examples))
    fit = partial(
        naive_bayes.fit, usable.where(col("split") == TRAIN), features, copies_share
    )
    model, log_entries = run_concurrently(
        examples.sparkSession, [fit, partial(_class_counts, usable)]
    )
    return _evaluate_and_save(
        usable,
        model,
        folder,
        log_entries | {"vocabulary_size": len(model.word_scores.words)},
    )


def train_on_encoder(
    examples: DataFrame,
    folder: str,
    encoder: PretrainedNetwork,
    epochs: int = HEAD_EPOCHS,
) -> TrainingResult:
    """Like ``train_classifier``, but fit a softmax head on a frozen encoder's sentence embeddings.

    Texts with no subword tokens are dropped. Each epoch is checkpointed alongside the model so training can resume.
    """
    embedded = materialize(
        drop_missing(examples).withColumn("embedding", encoder.embed("text"))
    )
    usable = embedded.dropna(subset="embedding")
    log_entries = _class_counts(usable)
    labels = sorted(
        row["label"] for row in log_entries["class_counts"] if row["split"] == TRAIN
    )
    if not labels:
        raise ValueError("there are no labelled examples to train on")
    history = train_head(
        usable,
        labels,
        len(usable.first()["embedding"]),
        epochs,
        f"{folder.rstrip('/')}-epochs",
    )
    model = EncoderClassifier(encoder, labels, history[-1].weights)
    return _evaluate_and_save(
        usable,
        model,
        folder,
        log_entries | {"epochs": [epoch.figures() for epoch in history]},
    )


def train_bias(
    spark: SparkSession,
    corpus: str,
    model: str,
    networks: str | None = None,
    features: int = NUM_FEATURES,
    copies_share: float = HOT_KEY_FRACTION,
) -> TrainingResult:
    """Train a model to predict ``bias_rating`` from ``heading`` alone, on 90% of a pipe-delimited corpus.

    Uses naive Bayes by default, or a softmax head on the pretrained encoder if a ``networks`` table is given.
    """
    examples = _split_examples(
        read_csv(spark, corpus, sep=PIPE), "row_id", label="bias_rating", text="heading"
    )
    return _train(examples, model, networks, features, copies_share)


def train_sentiment(
    spark: SparkSession,
    examples: str,
    model: str,
    networks: str | None = None,
    features: int = NUM_FEATURES,
    copies_share: float = HOT_KEY_FRACTION,
) -> TrainingResult:
    """Train a sentiment classifier on 90% of a headerless CSV of sentiment, text and an optional numeric id.

    Uses naive Bayes by default, or a softmax head on the pretrained encoder if a ``networks`` table is given.
    """
    df = _rename_columns_by_position(read_csv(spark, examples, header=False))
    return _train(
        _split_examples(df, "example_id", label="label", text="text"),
        model,
        networks,
        features,
        copies_share,
    )


def train_encoder_classifiers(
    spark: SparkSession,
    data: str,
    networks: str,
    models: str,
    epochs: int = HEAD_EPOCHS,
) -> dict[str, TrainingResult]:
    """Train the bias and sentiment classifiers on a pretrained encoder, using the tables in a data directory."""
    encoder = PretrainedNetwork.load(spark, networks, ENCODER)
    corpus, sentiments = (
        read_table(spark, data, name, spread=True)
        for name in ("corpus_shards", "sentiment_examples")
    )
    examples = {
        "bias": _split_examples(corpus, "row_id", label="bias_rating", text="heading"),
        "sentiment": _split_examples(
            sentiments, "example_id", label="sentiment", text="text"
        ),
    }
    train_fns = [
        partial(train_on_encoder, df, f"{models}/{task}", encoder, epochs)
        for task, df in examples.items()
    ]
    return dict(zip(examples, run_concurrently(spark, train_fns)))


def train_category(
    spark: SparkSession,
    train: str,
    test: str,
    encoder: str,
    model: str,
    epochs: int = 3,
) -> DataFrame:
    """Train a category head on a frozen encoder, save it, and score the test file with the saved model.

    Both files are CSV with a header and the columns label, text and an optional numeric id. Each epoch is
    checkpointed in a directory alongside the model so interrupted training can resume.
    """
    train_df, test_df = (
        _rename_columns_by_position(
            read_csv_inferred(spark, path, text_columns=2)
        ).withColumn("split", lit(split))
        for split, path in ((TRAIN, train), (TEST, test))
    )
    examples = materialize(train_df.unionByName(test_df, allowMissingColumns=True))
    word_encoder = Encoder.of(read_parquet(spark, encoder, SCHEMAS["encoder_vocab"]))
    history = train_category_head(
        examples, word_encoder, f"{model.rstrip('/')}-epochs", epochs, MAX_INPUT_LENGTH
    )
    row_counts = dict(examples.groupBy("split").count().collect())
    with storage.drafted(spark, model) as staging_dir:
        history[-1].as_classifier(word_encoder, MAX_INPUT_LENGTH).save(
            spark, staging_dir
        )
        _write_log(
            spark,
            staging_dir,
            {"rows": row_counts, "epochs": [epoch.figures() for epoch in history]},
        )

    reloaded = TextClassifier.load(spark, model)
    label_id = (
        nullif(array_position(lit(reloaded.labels), col("label")), lit(0)) - 1
    ).cast("int")
    prediction = when(is_blank("text"), FALLBACK_CATEGORY).otherwise(
        reloaded.predict("text")
    )
    return examples.where(col("split") == TEST).withColumns(
        {"label_id": label_id, "prediction": prediction}
    )


def train_category_head(
    examples: DataFrame,
    encoder: Encoder,
    folder: str,
    epochs: int = 3,
    max_tokens: int | None = None,
) -> list[Epoch]:
    """Train a softmax head on mean-pooled embeddings of (split, label, text) rows, saving each epoch in ``folder``.

    Embeddings are computed once. Rows with no label or no in-vocabulary word are dropped.
    """
    embedded = encoder.with_embedding(drop_missing(examples), "text", max_tokens)
    features = materialize(embedded.select("split", "label", "embedding"))
    label_counts = (
        features.where(col("split") == TRAIN)
        .groupBy("label")
        .agg(count("embedding").alias("usable"))
    )
    classes = _collect_sorted_records(label_counts, "label")
    if not any(row["usable"] for row in classes):
        raise ValueError("there are no labelled examples with a known word to train on")
    return train_head(
        features.dropna(),
        [row["label"] for row in classes],
        encoder.width,
        epochs,
        folder,
    )


def pages_to_bias_model(
    spark: SparkSession, pages: str, output: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save a bias model from fetched story pages, and return the valid cards with their predictions.

    The stages write ``extracted``, ``clean`` and ``model`` under ``output``; a rerun skips completed stages.
    """

    def write_clean_corpus(path: str) -> None:
        cards = scrape_stories(
            spark, pages, f"{output}/extracted", StreamRunConfig(f"{output}/checkpoint")
        )
        clean_corpus(cards, cutoff).write.parquet(path)

    storage.write_once(spark, f"{output}/clean", write_clean_corpus)
    key_columns = ["page_id", "card_no"]
    labelled = drop_missing(
        as_examples(
            spark.read.parquet(f"{output}/clean"),
            "bias_rating",
            "heading",
            keep=key_columns,
        )
    )
    examples = train_test_split(labelled, key_columns)
    if storage.exists(spark, f"{output}/model"):
        model = TextClassifier.load(spark, f"{output}/model")
    else:
        model = train_classifier(examples, f"{output}/model").model
    return examples.withColumn("prediction", model.predict("text"))


def cross_validate_by_outlet(
    corpus: DataFrame, num_folds: int = 5
) -> tuple[DataFrame, list[dict]]:
    """Run k-fold cross-validation grouped by outlet; return out-of-fold rating predictions and per-fold accuracy."""
    labelled = as_examples(corpus, "bias_rating", "heading", keep=["row_id", "source"])
    usable = drop_missing(labelled, ["label", "text", "source"])
    examples = salted_join(
        usable,
        materialize(datasets.assign_group_folds(usable, "source", num_folds)),
        ["source"],
    )
    predictions = materialize(
        naive_bayes.cross_val_predict(examples, num_folds).drop("text")
    )
    fold_metrics = _collect_sorted_records(
        evaluation.accuracy(predictions, "fold"), "fold"
    )
    log.info("accuracy on unseen outlets, per fold: %s", json.dumps(fold_metrics))
    return predictions, fold_metrics


def _train(
    examples: DataFrame,
    folder: str,
    networks: str | None,
    features: int,
    copies_share: float,
) -> TrainingResult:
    if networks:
        return train_on_encoder(
            examples,
            folder,
            PretrainedNetwork.load(examples.sparkSession, networks, ENCODER),
        )
    return train_classifier(examples, folder, features, copies_share)


def _class_counts(usable: DataFrame) -> dict:
    class_balance = _collect_sorted_records(
        datasets.compute_class_balance(usable, "split"), "split", "rank"
    )
    return {
        "examples": sum(row["examples"] for row in class_balance),
        "class_counts": class_balance,
    }


def _evaluate_and_save(
    usable: DataFrame,
    model: TextClassifier | EncoderClassifier,
    folder: str,
    log_entries: dict,
) -> TrainingResult:
    """Save and reload the model, evaluate both copies in one pass over the test split, then commit the directory."""
    spark = usable.sparkSession
    report_names = ("test_report", "test_report_after_reload")
    with storage.drafted(spark, folder) as staging_dir:
        model.save(spark, staging_dir)
        reloaded = type(model).load(spark, staging_dir)
        scored = with_predictions(
            usable.where(col("split") == TEST),
            dict(zip(report_names, (model, reloaded))),
        )
        predictions = scored.unpivot(
            "label", list(report_names), "report", "prediction"
        )
        log_entries = log_entries | {name: [] for name in report_names}
        for row in _collect_sorted_records(
            evaluation.classification_report(predictions, "report"), "kind", "label"
        ):
            log_entries[row.pop("report")].append(row)
        _write_log(spark, staging_dir, log_entries)
    return TrainingResult(usable, model, reloaded, log_entries)


def _split_examples(df: DataFrame, id_column: str, label: str, text: str) -> DataFrame:
    """Assign train/test splits by id, falling back to content and duplicate index if there is no id column."""
    if id_column not in df.columns:
        return train_test_split(
            add_duplicate_index(as_examples(df, label, text)), ["label", "text", "copy"]
        ).drop("copy")
    df = df.withColumn(id_column, col(id_column).cast("bigint"))
    return train_test_split(as_examples(df, label, text, keep=[id_column]), [id_column])


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename and cast a training file's columns to ``label``, ``text`` and, if there is a third, ``example_id``."""
    if len(df.columns) not in (2, 3):
        raise ValueError(
            f"expected a label, a text and optionally an id, but found the columns {df.columns}"
        )
    column_types = {"label": "string", "text": "string", "example_id": "bigint"}
    renamed = df.toDF(*list(column_types)[: len(df.columns)])
    return renamed.select(
        [col(name).cast(column_types[name]) for name in renamed.columns]
    )


def _collect_sorted_records(report: DataFrame, *order: str) -> list[dict]:
    rows = collect_bounded(
        report, model_size_limit(report.sparkSession), "rows in a report per label"
    ).to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in order])


def _write_log(spark: SparkSession, folder: str, log_entries: dict) -> None:
    storage.write_json(spark, f"{folder}/{LOG_FILE}", log_entries)
    for name, value in log_entries.items():
        log.info("%s: %s", name, json.dumps(value))
