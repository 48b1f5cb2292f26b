"""Versioned storage for a classifier, with one subdirectory per version."""

from pyspark.sql import SparkSession

from newslens.models.classifier import TextClassifier
from newslens.models.labelling import Classifier, load_classifier
from newslens.sources import storage


def _version_folder(model_dir: str, version: int) -> str:
    return f"{model_dir}/version-{version}"


def _latest_version(spark: SparkSession, model_dir: str) -> int:
    return max(
        (
            int(path.rpartition("-")[2])
            for path in storage.find(spark, model_dir, "version-*")
        ),
        default=0,
    )


def next_version_folder(spark: SparkSession, model_dir: str) -> str:
    """Return the path for the next version: ``version-1``, then ``version-2`` and so on."""
    return _version_folder(model_dir, _latest_version(spark, model_dir) + 1)


def save_next_version(
    spark: SparkSession, model: TextClassifier, model_dir: str
) -> None:
    """Save a classifier as a new version, visible to readers only once the write completes."""
    with storage.drafted(spark, next_version_folder(spark, model_dir)) as staging_path:
        model.save(spark, staging_path)


def load_latest(spark: SparkSession, model_dir: str) -> tuple[int, Classifier]:
    """Return the latest version number and its classifier."""
    version = _latest_version(spark, model_dir)
    if not version:
        raise FileNotFoundError(f"{model_dir} holds no model version")
    return version, load_classifier(spark, _version_folder(model_dir, version))
