"""The command line: ``python -m newslens.llm JOB --option value ...``."""

from collections.abc import Sequence

from newslens.cli import CommandLine
from newslens.llm import jobs

JOBS = {
    "extract": jobs.extract,
    "identify-languages": jobs.identify_languages,
    "train-quality": jobs.train_quality,
    "filter-quality": jobs.filter_quality,
    "deduplicate": jobs.deduplicate,
    "redact": jobs.redact,
    "encode": jobs.encode,
    "write-tokens": jobs.write_tokens,
    "pack": jobs.pack,
    "index-vectors": jobs.index_vectors,
    "search-index": jobs.search_index,
    "search-exactly": jobs.search_exactly,
}
_OPTION_HELP = {
    "docs": "Parquet table with doc_id and text",
    "end_id": "id that closes each document",
    "examples": "Parquet table of text and lang to learn from",
    "index": "folder of the index",
    "labels": "Parquet table of doc_id and quality, 0 or 1",
    "max_distance": "most bits in which linked fingerprints differ",
    "max_examples": "most labelled documents to learn from",
    "model": "JSON file of the model",
    "output": "where the job writes",
    "pad_id": "id that fills up a sequence",
    "pages": "Parquet table of page_id, url and html",
    "queries": "Parquet table of vec_id and embedding",
    "results": "vectors per query",
    "shingle_words": "words per shingle",
    "short_sequences": "leave a sequence unpadded if its length is a power of two",
    "threshold": "lowest score that is kept",
    "tokenizer": "local JSON file of the tokenizers library",
    "tokens": "folder written by write-tokens",
    "vectors": "Parquet table of vec_id and embedding",
    "window": "ids per sequence",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    CommandLine(
        "python -m newslens.llm",
        "Prepare a corpus for a language model.",
        JOBS,
        _OPTION_HELP,
    ).run(arguments)


if __name__ == "__main__":
    main()
