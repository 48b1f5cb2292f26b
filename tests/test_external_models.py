"""Test externally trained models as replacements for the built-in ones, in batch and streaming."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer, Tokenizer
from pyspark.ml.param.shared import HasOutputCol
from pyspark.sql.functions import array_remove, split, struct, transform
from newslens.models import naive_bayes
from newslens.models.labelling import load_classifier
from newslens.streaming import enrich
from newslens.streaming.runner import StreamRunConfig
from tests.support import (
    make_arrow_table,
    make_timestamp,
    make_dataframe,
    append_parquet_file,
    collect_sorted_rows,
)

EXAMPLES_SCHEMA = "label string, text string"


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    """Return a directory with a Spark ML sentiment pipeline and built-in category and bias models."""
    models_dir = tmp_path_factory.mktemp("mixed")
    stages = [
        Tokenizer(inputCol="text", outputCol="source"),
        CountVectorizer(inputCol="source", outputCol="features"),
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ),
        NaiveBayes(labelCol="class"),
        IndexToString(
            inputCol="prediction", outputCol="mood", labels=["negative", "positive"]
        ),
    ]
    sentiment_df = make_dataframe(
        spark, EXAMPLES_SCHEMA, [("positive", "wins"), ("negative", "loses")]
    )
    Pipeline(stages=stages).fit(sentiment_df).save(f"{models_dir}/sentiment")
    for task, labels in {
        "category": ("Sports", "Politics"),
        "bias": ("left", "right"),
    }.items():
        naive_bayes.fit(
            make_dataframe(spark, EXAMPLES_SCHEMA, zip(labels, ("alba", "brill")))
        ).save(spark, f"{models_dir}/{task}")
    return models_dir


def test_stream_labelling_supports_mixed_model_types(spark, models, tmp_path):
    texts = [b"Alba wins", b"Brill loses", None]
    topic = append_parquet_file(
        tmp_path / "topic",
        make_arrow_table(
            "news_messages",
            [(n, make_timestamp(), b"a", t) for n, t in enumerate(texts)],
        ),
    )
    output = enrich.label(
        spark,
        topic,
        str(models),
        f"{tmp_path}/output",
        StreamRunConfig(f"{tmp_path}/checkpoint"),
    )
    published_records = [
        json.loads(payload)
        for _, payload in collect_sorted_rows(
            output.read().select("message_id", "payload")
        )
    ]
    assert [list(record.values()) for record in published_records] == [
        ["a", "Alba wins", ["positive"], "Sports", ["left"]],
        ["a", "Brill loses", ["negative"], "Politics", ["right"]],
        ["a", [], "General", []],
    ]


def test_load_classifier_raises_when_directory_has_no_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no model"):
        load_classifier(spark, str(tmp_path))


class WordAnnotator(Transformer, HasOutputCol):
    """Stub final pipeline stage that emits one annotation per word."""

    def _transform(self, dataset):
        words = array_remove(split("text", " "), "")
        return dataset.withColumn(
            self.getOutputCol(),
            transform(words, lambda word: struct(word.alias("result"))),
        )
