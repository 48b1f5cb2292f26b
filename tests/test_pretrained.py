"""Compare the pretrained tagger and networks with a reference implementation that scores one text at a time."""

import json
import unicodedata
from collections import Counter
from functools import cache

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
import pytest
import regex

from newslens.jobs import training
from newslens.models.labelling import load_classifier
from newslens.operators import records
from newslens.plans import enrichment, entities
from newslens.plans import training as training_queries
from newslens.sources.tables import read_table, table_path
from newslens.sources.text_files import write_csv
from newslens.streaming import enrich
from newslens.streaming.runner import StreamRunConfig
from tests.odd_tables import TEXTS
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_timestamp,
    compute_accuracy_gain_over_baseline,
    append_parquet_file,
    fetch_sql_rows,
)
from tests.test_models import compute_reference_wordpieces
from tests.test_streaming import delete_last_commits

MAX_WORDPIECES = 510


class ReferenceModels:
    """Naive reference inference for the models in a data directory."""

    def __init__(self, data_dir: str):
        weight_rows = fetch_sql_rows(data_dir, "FROM supplied_tagger")
        self.weights = {
            (feature, value, tag): weight for feature, value, tag, weight in weight_rows
        }
        self.tags = sorted({tag for *_, tag in self.weights})
        self.networks = {
            row["name"]: row
            for row in pq.read_table(
                table_path(data_dir, "supplied_networks")
            ).to_pylist()
        }
        for row in self.networks.values():
            row["ids"] = {
                piece: token_id for token_id, piece in enumerate(row["vocabulary"])
            }
            row["session"] = onnxruntime.InferenceSession(row["model"])
        self.pieces = cache(
            lambda network_name, text: compute_reference_wordpieces(
                text or "", self.networks[network_name]["ids"]
            )
        )

    def output(self, network_name: str, wordpieces: list[str]) -> np.ndarray:
        input_ids = np.array(
            [
                [
                    self.networks[network_name]["ids"][piece]
                    for piece in ["[CLS]", *wordpieces, "[SEP]"]
                ]
            ]
        )
        return self.networks[network_name]["session"].run(
            None, {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        )[0][0]

    def category(self, wordpieces: list[str]) -> str:
        if not 0 < len(wordpieces) <= MAX_WORDPIECES:
            return "General"
        return self.networks["category"]["labels"][
            self.output("category", wordpieces).argmax()
        ]

    def category_of_whole(self, wordpieces: list[str]) -> str:
        chunks = [
            wordpieces[start : start + MAX_WORDPIECES]
            for start in range(0, len(wordpieces), MAX_WORDPIECES)
        ]
        scores = sum(len(chunk) * self.output("category", chunk) for chunk in chunks)
        return (
            self.networks["category"]["labels"][scores.argmax()]
            if wordpieces
            else "General"
        )

    def names(self, text: str | None) -> list[list[str]]:
        tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+|\P{White_Space}", text or "")
        words = [*map(str.lower, tokens), ""]
        shapes = [
            *[
                "X" if unicodedata.category(token[0]) == "Lu" else "x"
                for token in tokens
            ],
            "",
        ]
        mentions, previous_tag = [], ""
        for i, token in enumerate(tokens):
            features = {
                "word": words[i],
                "previous_word": words[i - 1],
                "next_word": words[i + 1],
                "suffix": words[i][-3:],
            }
            features |= {
                "shape": shapes[i],
                "next_shape": shapes[i + 1],
                "previous_tag": previous_tag,
            }
            tag = max(
                self.tags,
                key=lambda tag: sum(
                    self.weights.get((*item, tag), 0) for item in features.items()
                ),
            )
            if tag[0] == "I" and tag[2:] == previous_tag[2:]:
                mentions[-1][1] += f" {token}"
            elif tag != "O":
                mentions.append([tag[2:], token])
            previous_tag = tag
        return mentions

    def word_counts(self, texts: list[str | None]) -> Counter:
        entity_names = [
            name for text in texts for name in {name for _, name in self.names(text)}
        ]
        return Counter(
            regex.sub("[^a-z0-9 ]", "", " ".join(entity_names).lower()).split()
        )


@pytest.fixture(scope="module")
def by_hand(small_tables) -> ReferenceModels:
    return ReferenceModels(small_tables)


@pytest.fixture(scope="module")
def texts(small_tables) -> list[str | None]:
    sample_texts = [
        text
        for _, text in fetch_sql_rows(
            small_tables, "SELECT message_id, text FROM messages WHERE message_id < 300"
        )
    ]
    return [
        *sample_texts,
        *TEXTS,
        "plan " * MAX_WORDPIECES,
        "plan " * (MAX_WORDPIECES + 1),
        "́",
    ]


def make_messages_table(texts: list[str | None]):
    return make_arrow_table(
        "news_messages",
        [
            (message_id, make_timestamp(), None, text and text.encode())
            for message_id, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="module")
def folder(small_tables, texts, tmp_path_factory) -> str:
    """Create a data directory with the sample examples and models, using ``texts`` as the headline topic."""
    data_dir = str(tmp_path_factory.mktemp("pretrained"))
    for table_name in (
        "supplied_tagger",
        "supplied_networks",
        "sentiment_examples",
        "corpus_shards",
    ):
        pq.write_table(
            pq.read_table(table_path(small_tables, table_name)),
            table_path(data_dir, table_name),
        )
    pq.write_table(make_messages_table(texts), table_path(data_dir, "news_messages"))
    return data_dir


def test_named_entities_match_reference_tagger(spark, folder, texts, by_hand):
    def get_distinct_entities(text: str | None, type_prefix: str) -> list[str]:
        return list(
            dict.fromkeys(
                name
                for entity_type, name in by_hand.names(text)
                if entity_type.startswith(type_prefix)
            )
        )

    expected = [
        (
            message_id,
            *[
                get_distinct_entities(text, type_prefix)
                for type_prefix in ("", "PERSON", "PLACE", "ORG")
            ],
        )
        for message_id, text in enumerate(texts)
    ]
    assert_rows_equal(entities.tagged_named_entities(spark, folder), expected)


def test_tagger_is_robust_to_sentence_case_and_title_case(
    spark, small_tables, tmp_path
):
    # The headlines and entity names are fictional.
    headlines = [
        "Senator rejects budget plan in Port Corvo",
        "Senator Rejects Budget Plan",
        "Voters praise Fenn Party",
    ]
    append_parquet_file(
        tmp_path / "news_messages.parquet", make_messages_table(headlines)
    )
    tagged_df = entities.tagged_named_entities(
        spark, str(tmp_path), table_path(small_tables, "supplied_tagger")
    )
    assert_rows_equal(
        tagged_df.drop("entities"),
        [(0, [], ["Port Corvo"], []), (1, [], [], []), (2, [], [], ["Fenn Party"])],
    )


def test_category_batch_scoring_matches_reference_and_beats_baseline(
    spark, small_tables, by_hand
):
    scored_df = training_queries.batch_score(spark, small_tables)
    examples = fetch_sql_rows(
        small_tables, "SELECT example_id, text, label FROM category_examples"
    )
    assert_rows_equal(
        scored_df,
        [
            (*row, by_hand.category_of_whole(by_hand.pieces("category", row[1])))
            for row in examples
        ],
    )
    assert compute_accuracy_gain_over_baseline(scored_df.dropna().toPandas()) > 0.3


def test_long_example_is_scored_without_truncation(
    spark, small_tables, by_hand, tmp_path
):
    text_by_label = dict(
        fetch_sql_rows(
            small_tables,
            "SELECT label, string_agg(text, ' ') FROM category_examples GROUP BY 1",
        )
    )
    prefix_text, body_text = sorted(filter(None, text_by_label.values()), key=len)[-2:]
    text = " ".join(
        [
            *(prefix_text.split() * MAX_WORDPIECES)[:MAX_WORDPIECES],
            *(body_text.split() * MAX_WORDPIECES)[: 6 * MAX_WORDPIECES],
        ]
    )
    append_parquet_file(
        tmp_path / "category_examples.parquet",
        make_arrow_table("category_examples", [(1, "test", None, text)]),
    )
    append_parquet_file(
        tmp_path / "supplied_networks.parquet",
        pq.read_table(table_path(small_tables, "supplied_networks")),
    )
    wordpieces = by_hand.pieces("category", text)
    expected = by_hand.category_of_whole(wordpieces)
    assert expected != by_hand.category(wordpieces[:MAX_WORDPIECES])
    assert_rows_equal(
        training_queries.batch_score(spark, str(tmp_path)).select("prediction"),
        [(expected,)],
    )


def test_encoder_classifiers_use_all_valid_rows_and_beat_baseline(spark, tables):
    reference = ReferenceModels(tables)
    result_pdf = training_queries.train_encoder_classifiers(spark, tables).toPandas()
    sql_by_task = {
        "bias": "row_id, bias_rating, heading FROM corpus_shards",
        "sentiment": "* FROM sentiment_examples",
    }
    for task, sql_fragment in sql_by_task.items():
        valid_rows = [
            row
            for row in fetch_sql_rows(tables, f"SELECT {sql_fragment}")
            if row[1] and reference.pieces("encoder", row[2])
        ]
        ids, labels, task_texts = zip(*valid_rows)
        task_pdf = (
            result_pdf[result_pdf.task == task]
            .sort_values("id")
            .assign(text=task_texts)
        )
        assert (tuple(task_pdf.id), tuple(task_pdf.label)) == (ids, labels)
        token_embeddings = [
            reference.output(
                "encoder", reference.pieces("encoder", text)[:MAX_WORDPIECES]
            )[1:-1]
            for text in task_texts
        ]
        np.testing.assert_allclose(
            task_pdf.vector_norm,
            [np.linalg.norm(vectors.mean(axis=0)) for vectors in token_embeddings],
            rtol=1e-4,
        )
        assert task_pdf.groupby("text").prediction.nunique().max() == 1
        assert set(task_pdf.prediction) <= set(
            task_pdf.label[task_pdf.split == "train"]
        )
        assert (
            compute_accuracy_gain_over_baseline(task_pdf[task_pdf.split == "test"])
            > 0.2
        )


def test_csv_training_supports_pretrained_encoder(spark, small_tables, tmp_path):
    write_csv(
        read_table(spark, small_tables, "sentiment_examples").drop("example_id"),
        f"{tmp_path}/lines",
        header=False,
    )
    networks_path = table_path(small_tables, "supplied_networks")
    training_result = training.train_sentiment(
        spark, f"{tmp_path}/lines", f"{tmp_path}/model", networks_path
    )
    log = json.loads((tmp_path / "model" / training.LOG_FILE).read_text())
    assert (
        log["test_report"] == log["test_report_after_reload"] != []
        and len(log["epochs"]) == training.HEAD_EPOCHS + 1
    )
    predictions_df = load_classifier(spark, f"{tmp_path}/model").with_prediction(
        training_result.examples
    )
    assert predictions_df.where(
        predictions_df.prediction != training_result.model.predict_from("embedding")
    ).isEmpty()


def test_enrichment_job_tolerates_inference_failures(spark, folder, texts, by_hand):
    result_df = enrichment.enrich_stream_with_networks(spark, folder)
    assert_rows_equal(
        result_df.where("kind = 'count'").select("word", "count"),
        by_hand.word_counts(texts).items(),
    )
    labelled_df = result_df.where("kind = 'headline'").selectExpr(
        "heading", "category", "size(sentiment)", "size(bias_rating)"
    )
    tokenized_texts = [by_hand.pieces("category", text) for text in texts]
    assert_rows_equal(
        labelled_df,
        [
            (text, by_hand.category(wordpieces), *[int(bool(wordpieces))] * 2)
            for text, wordpieces in zip(texts, tokenized_texts)
        ],
    )


def test_tagged_word_counts_are_correct_after_retry_and_restart(
    spark, small_tables, folder, texts, by_hand, tmp_path, setting
):
    setting("spark.sql.shuffle.partitions", 2)
    model_paths = [
        table_path(small_tables, table_name)
        for table_name in ("supplied_tagger", "supplied_networks")
    ]
    for batch_texts in (texts[::2], texts[1::2]):
        delete_last_commits(tmp_path)
        topic_path = append_parquet_file(
            tmp_path / "topic", make_messages_table(batch_texts)
        )
        output = enrich.enrich(
            spark,
            topic_path,
            small_tables,
            f"{tmp_path}/output",
            StreamRunConfig(f"{tmp_path}/state"),
            *model_paths,
        )
    assert records.decode_headlines(output.read()).count() == len(texts)
    assert_rows_equal(
        records.get_final_counts(output.read()), by_hand.word_counts(texts).items()
    )
    assert_rows_equal(
        entities.tagged_entity_word_counts(spark, folder),
        by_hand.word_counts(texts).items(),
    )
