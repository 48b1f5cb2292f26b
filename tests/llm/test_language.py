"""Tests for language identification: metadata signals resolve ambiguous text but never override unambiguous text."""

import zlib

import numpy as np
import pytest

from newslens.llm import addresses, language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

# Synthetic sentences of equal length, so "hotel" has the same frequency in each language.
SENTENCES = {
    "de": "der hund schläft und die katze frisst nicht hotel",
    "en": "the dog sleeps while the cats will not eat it hotel",
    "fr": "le chien dort et la chatte ne mange pas bien hotel",
}
DOCUMENTS_SCHEMA = "doc_id bigint, text string, url string, hint string"


@pytest.fixture(scope="module")
def model(spark) -> language.TextModel:
    invalid_rows = [(None, "unlabelled"), ("", "unlabelled"), ("en", None), ("en", "")]
    return language.TextModel.train(
        make_dataframe(
            spark, "lang string, text string", [*SENTENCES.items(), *invalid_rows]
        )
    )


def test_markup_suffix_domain_and_host_each_resolve_ambiguous_text(
    spark, model, as_if_large
):
    language_by_url = {
        "https://a.journal.example": "fr",
        "https://de.mixed.example": "de",
        "https://en.mixed.example": "en",
    }
    background_rows = [
        (-1, SENTENCES[code], url, code) for url, code in language_by_url.items()
    ] * 30
    background_rows += [(-1, SENTENCES["en"], None, None)] * 30
    cases = [
        ("hotel", None, None, "en"),
        ("hotel", None, "fr", "fr"),
        ("hotel", None, "zz", "en"),
        ("hotel", "http://new.example.de/x", None, "de"),
        ("hotel", "http://new.journal.example", None, "fr"),
        ("hotel", "HTTP://DE.mixed.example:80/", None, "de"),
        (SENTENCES["fr"], "https://de.mixed.example", "de", "fr"),
        ("собака спит и кошка не ест", "https://de.mixed.example", None, "und"),
        ("12 + 34", "https://de.mixed.example", "de", "und"),
        (None, "", "", "und"),
    ]
    docs = make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [*background_rows, *[(n, *case[:3]) for n, case in enumerate(cases)]],
    )
    docs = add_conflicting_columns(
        docs, "host", "votes", "declared", "keys", "language"
    )
    predictions = collect_sorted_rows(
        language.identify_languages(docs, model, url="url", declared="hint")
    )
    assert len(predictions) == len(background_rows) + len(cases) and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert [row[1] for row in predictions[len(background_rows) :]] == [
        case[3] for case in cases
    ]


def test_filter_keeps_only_confident_predictions_in_requested_languages(spark, model):
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                *SENTENCES.values(),
                " ".join([SENTENCES["de"]] * 9000),
                "hotel",
                "",
                None,
            ],
        ),
        "accepted",
    )
    predictions = language.identify_languages(docs, model).cache()
    assert_rows_equal(
        language.filter_by_language(docs, predictions, min_confidence=0.9),
        docs.where("doc_id < 4"),
    )
    assert_rows_equal(
        language.filter_by_language(docs, predictions, ["de"], 0.9),
        docs.where("doc_id IN (0, 3)"),
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_model_without_training_data_predicts_undetermined(spark, texts):
    empty_model = language.TextModel.train(
        make_dataframe(spark, "lang string, text string", [])
    )
    assert_rows_equal(
        language.identify_languages(documents(spark, texts), empty_model).select(
            "language"
        ),
        [("und",)] * len(texts),
    )


def test_extracts_declared_language_domain_and_suffix(spark):
    rows = [
        (
            "<HTML class=x LANG='de-AT'>",
            "https://u:p@News.Example.co.uk:8/a?b@c",
            "de",
            "example.co.uk",
            "uk",
        ),
        (
            '<html><meta content="fr" http-equiv=Content-Language>',
            "a.example.com:80",
            "fr",
            "example.com",
            "com",
        ),
        ("<html data-lang=es><p lang=en>", "src0", None, "src0", ""),
        (None, "/relative", None, None, None),
    ]
    host = addresses.extract_host("url")
    columns = [
        language.declared_language("html"),
        addresses.extract_domain(host),
        addresses.extract_suffix(host),
    ]
    assert_rows_equal(
        make_dataframe(spark, "html string, url string", rows).select("*", *columns),
        rows,
    )


def test_accuracy_on_held_out_documents_and_pages(spark, tables):
    predictions = collect_sorted_rows(queries.languages(spark, tables))
    doc_languages = dict(read_table_rows(tables, "documents", "doc_id", "lang"))
    held_out = [
        row
        for row in predictions
        if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
    ]
    assert np.mean([row[2] == doc_languages[row[0]] for row in held_out]) > 0.98
    page_languages = {
        page_id: url.split("/")[3]
        for page_id, url in read_table_rows(tables, "pages", "page_id", "url")
    }
    assert (
        np.mean(
            [row[2] == page_languages[row[1]] for row in predictions if row[0] is None]
        )
        > 0.98
    )
    assert len(predictions) == len(doc_languages) + len(page_languages)
