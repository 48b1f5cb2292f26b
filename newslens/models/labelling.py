"""Load the sentiment, category and bias classifiers from any supported format and apply them to headlines."""

from collections import defaultdict
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, when

from newslens.functions.text import is_blank
from newslens.models.classifier import (
    TASKS,
    TextClassifier,
    predict_with_models,
    load_pretrained_classifiers,
)
from newslens.models.external import FunctionClassifier, PipelineClassifier
from newslens.models.networks import LongTexts
from newslens.models.pretrained import (
    CATEGORY,
    EncoderClassifier,
    PretrainedNetwork,
    apply_heads,
)
from newslens.session import run_concurrently
from newslens.sources import storage
from newslens.sources.tables import table_path

FALLBACK_CATEGORY = "General"

# Model loaders, keyed by the file or subfolder that identifies the saved model's format.
_LOADERS = {
    "model.json": TextClassifier.load,
    "head.json": EncoderClassifier.load,
    "model.onnx": FunctionClassifier.load_onnx,
    "stages": PipelineClassifier.load,
}


class Classifier(Protocol):
    """Model interface required by the labelling jobs."""

    def with_prediction(
        self, df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the predicted label for the ``text`` column as ``output_col``, or null if there is no prediction."""


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load a model saved by this library, a saved Spark ML pipeline, or an exported ONNX classifier."""
    for marker, loader in _LOADERS.items():
        if storage.exists(spark, f"{folder}/{marker}"):
            return loader(spark, folder)
    raise FileNotFoundError(
        f"{folder} holds no model: expected one of {', '.join(_LOADERS)}"
    )


def load_classifiers(
    spark: SparkSession, folder: str, networks_table: str | None = None
) -> dict[str, Classifier]:
    """Load each task's classifier from a folder containing either pretrained models or one saved model per task.

    If ``networks_table`` is given, its pretrained category network predicts the category from untruncated text.
    """
    overrides = {}
    if networks_table:
        overrides["category"] = PretrainedNetwork.load(
            spark, networks_table, CATEGORY
        ).classifier(LongTexts.UNCUT)
    if storage.exists(spark, table_path(folder, "supplied_models")):
        return load_pretrained_classifiers(spark, folder) | overrides
    tasks = [task for task in TASKS if task not in overrides]
    classifiers = run_concurrently(
        spark, [partial(load_classifier, spark, f"{folder}/{task}") for task in tasks]
    )
    return dict(zip(tasks, classifiers)) | overrides


def with_predictions(df: DataFrame, classifiers: dict[str, Classifier]) -> DataFrame:
    """Add each model's prediction for ``text`` as a column named after the model.

    Linear models share one tokenization pass, and models with the same encoder share its embeddings.
    """
    linear_models = {}
    heads_by_encoder = defaultdict(dict)
    for name, model in classifiers.items():
        if isinstance(model, TextClassifier):
            linear_models[name] = model
        elif isinstance(model, EncoderClassifier):
            heads_by_encoder[model.encoder.digest][name] = model
        else:
            df = model.with_prediction(df, name)
    head_labels = [
        apply_heads(heads, next(iter(heads.values())).encoder.embed("text"))
        for heads in heads_by_encoder.values()
    ]
    for labels in (
        [predict_with_models(linear_models, "text"), *head_labels]
        if linear_models
        else head_labels
    ):
        df = df.withColumn("_labels", labels).select("*", "_labels.*").drop("_labels")
    return df


def label_headlines(
    headlines_df: DataFrame, classifiers: dict[str, Classifier]
) -> DataFrame:
    """Rename ``text`` to ``heading`` and add ``sentiment``, ``category`` and ``bias_rating``.

    ``sentiment`` and ``bias_rating`` are single-element arrays. If the heading is blank, or a model fails or returns
    no prediction, the affected columns default to an empty array or the fallback category.
    """
    labelled_df = with_predictions(
        headlines_df.withColumn("blank", is_blank("text")), classifiers
    )

    def get_label(task: str) -> Column:
        return when(~col("blank"), col(task))

    def get_label_array(task: str) -> Column:
        return when(get_label(task).isNotNull(), array(task)).otherwise(array())

    return labelled_df.select(
        *[name for name in headlines_df.columns if name != "text"],
        col("text").alias("heading"),
        get_label_array("sentiment").alias("sentiment"),
        coalesce(get_label("category"), lit(FALLBACK_CATEGORY)).alias("category"),
        get_label_array("bias").alias("bias_rating"),
    )
