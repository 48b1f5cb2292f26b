"""End-to-end tests that run the jobs through the CLI, from input files to output files."""

import pytest

from newslens.llm import queries
from newslens.llm.__main__ import JOBS, main
from newslens.llm.tokenizer import tokenizer_path
from tests.support import assert_rows_equal, collect_sorted_rows


def run(job: str, **options) -> None:
    main(
        [
            job,
            *[
                f"--{option.replace('_', '-')}={value}"
                for option, value in options.items()
            ],
        ]
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_help_prints_usage(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert f"usage: python -m newslens.llm {job}" in capsys.readouterr().out


def test_pipeline_packs_documents_into_training_sequences(
    spark, small_tables, tmp_path
):
    docs_path = f"{small_tables}/documents.parquet"
    tokenizer_file = tokenizer_path(queries.TOKENIZER)
    run(
        "train-quality",
        docs=docs_path,
        labels=f"{small_tables}/labels.parquet",
        model=tmp_path / "model.json",
    )
    run(
        "filter-quality",
        docs=docs_path,
        model=tmp_path / "model.json",
        output=tmp_path / "good",
        threshold=0.5,
    )
    run("deduplicate", docs=tmp_path / "good", output=tmp_path / "distinct")
    run("redact", docs=tmp_path / "distinct", output=tmp_path / "clean")
    run(
        "write-tokens",
        docs=tmp_path / "clean",
        tokenizer=tokenizer_file,
        end_id=49407,
        output=tmp_path / "tokens",
    )
    run(
        "pack",
        tokens=tmp_path / "tokens",
        output=tmp_path / "sequences",
        window=512,
        pad_id=49406,
    )
    run(
        "encode",
        docs=tmp_path / "clean",
        tokenizer=tokenizer_file,
        output=tmp_path / "ids",
    )
    encoded_df = spark.read.parquet(f"{tmp_path}/ids")
    assert 100 < encoded_df.count() < spark.read.parquet(docs_path).count()
    packed_df = (
        spark.read.parquet(f"{tmp_path}/sequences")
        .selectExpr("explode(input_ids)")
        .where("col < 49406")
    )
    assert_rows_equal(
        packed_df.groupBy("col").count(),
        encoded_df.selectExpr("explode(ids)").groupBy("col").count(),
    )


def test_pipeline_identifies_languages_of_extracted_pages(
    spark, small_tables, tmp_path
):
    run("extract", pages=f"{small_tables}/pages.parquet", output=tmp_path)
    docs_df = spark.read.parquet(f"{tmp_path}/texts").withColumnRenamed(
        "page_id", "doc_id"
    )
    docs_df.write.parquet(f"{tmp_path}/docs")
    examples_path = f"{small_tables}/documents.parquet"
    run(
        "identify-languages",
        docs=tmp_path / "docs",
        examples=examples_path,
        output=tmp_path / "languages",
    )
    languages_df = spark.read.parquet(f"{tmp_path}/languages").select(
        "doc_id", "language"
    )
    assert_rows_equal(
        languages_df, docs_df.selectExpr("doc_id", "split(url, '/')[3] AS language")
    )


def test_saved_index_results_include_exact_nearest_neighbour(
    spark, small_tables, tmp_path
):
    vectors_path = f"{small_tables}/embeddings.parquet"
    run("index-vectors", vectors=vectors_path, index=tmp_path / "index")
    run(
        "search-index",
        index=tmp_path / "index",
        queries=vectors_path,
        output=tmp_path / "near",
        results=5,
    )
    run(
        "search-exactly",
        vectors=vectors_path,
        queries=vectors_path,
        output=tmp_path / "best",
        results=1,
    )
    approx_df, exact_df = (
        spark.read.parquet(f"{tmp_path}/{name}").select("query_id", "vec_id")
        for name in ("near", "best")
    )
    assert exact_df.count() == spark.read.parquet(vectors_path).count() and set(
        collect_sorted_rows(exact_df)
    ) < set(collect_sorted_rows(approx_df))
