"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import defaultdict

import corpus_pipeline
from newslens.llm import queries
from newslens.sources.workspace import materialize
from tests.llm.corpus import read_table_rows, add_conflicting_columns, write_tables
from tests.support import assert_rows_equal, collect_sorted_rows


def test_each_stage_drops_or_redacts_its_injected_document(
    spark, small_tables, tmp_path, library_ids
):
    source_rows = read_table_rows(
        small_tables, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    labels = read_table_rows(small_tables, "labels", "doc_id", "quality")
    high_quality_ids = {doc_id for doc_id, quality in labels if quality}
    longest_text = max(
        (text for doc_id, text, *_ in source_rows if doc_id in high_quality_ids),
        key=len,
    )
    # Injected test documents: spam, Cyrillic text, a near-duplicate and a synthetic email address.
    injected_texts = {
        9001: "SPAM!! " * 300,
        9002: "".join(
            chr(0x430 + ord(char) % 32) if char.islower() else char
            for char in longest_text.lower()
        ),
        9003: longest_text.replace(" ", "  ") + " Reanon.",
        9004: " ".join(longest_text.split()[:300][::-1]) + " ada@mail.example",
    }
    injected_rows = [
        (doc_id, text, None, None, len(text)) for doc_id, text in injected_texts.items()
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[
            *source_rows,
            *injected_rows,
            injected_rows[-1],
            (9005, None),
            (9006, ""),
        ],
        labels=labels,
    )

    docs = add_conflicting_columns(
        queries.read_table(spark, data_dir, "documents"), "score", "language"
    )
    stage_outputs = []
    columns = docs.columns
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        stage_outputs.append(dict(collect_sorted_rows(docs.select("doc_id", "text"))))
    assert [sorted(texts.keys() & injected_texts) for texts in stage_outputs] == [
        [9002, 9003, 9004],
        [9003, 9004],
        [9004],
        [9004],
    ]
    assert (
        high_quality_ids <= stage_outputs[1].keys()
        and not {9005, 9006} & stage_outputs[1].keys()
    )
    assert (
        stage_outputs[3][9004].endswith(" [EMAIL]")
        and docs.where("n_chars <> length(text)").isEmpty()
    )
    assert all(
        text == stage_outputs[2][doc_id]
        for doc_id, text in stage_outputs[3].items()
        if "[" not in text
    )

    packed = defaultdict(list)
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "start", "ids")
    ):
        packed[doc_id] += ids
    assert packed == {
        doc_id: [*library_ids(text), 2] for doc_id, text in stage_outputs[3].items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_tables(tmp_path, documents=[], labels=[])), []
    )
