"""A softmax head on frozen embeddings, checkpointed after each epoch so that training can be resumed.

Each epoch is one full-batch update, with the gradient preconditioned by a fixed bound on the Hessian of the loss
(Böhning, 1992). This needs no learning rate, never increases the loss, gets close to the best accuracy in a single
epoch, and does not depend on how the rows are partitioned.
"""

import logging
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from newslens.models.arrays import sum_over_batches, to_matrix
from newslens.models.classifier import TextClassifier
from newslens.models.encoder import Encoder
from newslens.operators.datasets import TRAIN
from newslens.sources import storage

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class Epoch:
    """A checkpoint of the head and its metrics. ``weights`` has one row per label, with the intercept last."""

    epoch: int
    train_rows: int
    test_rows: int
    train_loss: float
    test_accuracy: float | None
    labels: list[str]
    weights: list[list[float]]

    def figures(self) -> dict:
        """Return this epoch's metrics for the learning curve."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("labels", "weights")
        }

    def as_classifier(
        self, encoder: Encoder, max_tokens: int | None = None
    ) -> TextClassifier:
        """Build a classifier from this head and the encoder that produced its training embeddings."""
        weights = np.array(self.weights)
        return TextClassifier.on_encoder(
            encoder, self.labels, weights[:, :-1], weights[:, -1], max_tokens=max_tokens
        )


def train_head(
    features: DataFrame, labels: list[str], width: int, epochs: int, checkpoint_dir: str
) -> list[Epoch]:
    """Train on rows of ``split``, ``label`` and ``embedding``, and return the history from epoch 0 (untrained).

    Each completed epoch is saved to ``checkpoint_dir``, and training resumes from the latest checkpoint there.
    """
    spark = features.sparkSession
    history = [
        Epoch(**storage.read_json(spark, path))
        for path in storage.find(spark, checkpoint_dir, "epoch-*.json")
    ]
    if history and history[-1].labels != labels:
        raise ValueError(
            f"{checkpoint_dir} holds epochs for the labels {history[-1].labels}, not {labels}"
        )
    if len(history) > epochs:
        return history[: epochs + 1]

    label_id = array_position(lit(labels), col("label")) - 1
    df = features.select(
        (col("split") == TRAIN).alias("in_train"),
        label_id.alias("label_id"),
        "embedding",
    )
    weights = (
        np.array(history[-1].weights) if history else np.zeros((len(labels), width + 1))
    )
    for index in range(max(len(history) - 1, 0), epochs + 1):
        shapes = [(4,), weights.shape, (width + 1, width + 1)]
        (n_train, n_test, loss, n_correct), gradient, gram = sum_over_batches(
            df, partial(_compute_batch_stats, weights), shapes
        )
        if index == len(history):
            accuracy = float(n_correct / n_test) if n_test else None
            epoch = Epoch(
                index,
                int(n_train),
                int(n_test),
                float(loss / n_train),
                accuracy,
                labels,
                weights.tolist(),
            )
            with storage.drafted(
                spark, f"{checkpoint_dir}/epoch-{index:04d}.json"
            ) as staging_path:
                storage.write_json(spark, staging_path, asdict(epoch))
            history.append(epoch)
            log.info(
                "epoch %d: train loss %.4f, test accuracy %s",
                index,
                epoch.train_loss,
                accuracy,
            )
        weights = (
            weights
            - 2
            * np.linalg.solve(
                gram + _RIDGE_PENALTY * n_train * np.eye(width + 1), gradient.T
            ).T
        )
    return history


def _compute_batch_stats(
    weights: np.ndarray, batch: pa.RecordBatch
) -> tuple[list[float], np.ndarray, np.ndarray]:
    """Return a batch's metrics and the gradient and Gram matrix of its training rows. Unknown labels have ID -1."""
    inputs = np.column_stack([to_matrix(batch["embedding"]), np.ones(len(batch))])
    label_ids = batch["label_id"].to_numpy()
    is_train = batch["in_train"].to_numpy(zero_copy_only=False)
    logits = inputs @ weights.T
    log_probs = logits[is_train] - np.logaddexp.reduce(
        logits[is_train], axis=1, keepdims=True
    )
    targets = np.eye(len(weights))[label_ids[is_train]]
    n_correct = (logits.argmax(axis=1) == label_ids)[~is_train].sum()
    metrics = [
        is_train.sum(),
        (~is_train).sum(),
        -(log_probs * targets).sum(),
        n_correct,
    ]
    return (
        metrics,
        (np.exp(log_probs) - targets).T @ inputs[is_train],
        inputs[is_train].T @ inputs[is_train],
    )
