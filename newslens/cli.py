"""Command-line interface: ``python -m newslens JOB --option value ...``.

Each job is a library function, and its options are that function's parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from newslens.jobs import corpus, crawl, history, language, training
from newslens.operators import records, search
from newslens.plans import catalog
from newslens.session import get_session
from newslens.streaming import (
    collect,
    enrich,
    index,
    monitor,
    panels,
    pickups,
    repeats,
    replay,
    stories,
)
from newslens.streaming.runner import StreamRunConfig


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None, rows: int = 20
) -> None:
    """Run a named query over a table directory and either write the result as Parquet or print its first rows."""
    result = catalog.queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=80)


def search_index(
    spark: SparkSession, table: str, queries: list[str], results: int = 20
) -> None:
    """Print the indexed headlines that best match each keyword query."""
    matches = search.search(
        records.select_headline_records(index.read_index(spark, table)),
        queries,
        results,
    )
    matches.orderBy("query", "rank").show(len(queries) * results, truncate=False)


JOBS: dict[str, Callable] = {
    "collect": collect.collect_all,
    "collect-feed": collect.collect_feed,
    "collect-forum": collect.collect_forum,
    "replay": replay.replay_corpus,
    "enrich": enrich.enrich,
    "label": enrich.label,
    "label-sentiment": enrich.label_sentiment,
    "count-words": enrich.count_words,
    "backfill-words": enrich.backfill_words,
    "index": index.index_records,
    "compact-index": history.compact_index,
    "live": index.feeds_to_index,
    "hourly-counts": panels.keep_hourly_counts,
    "top-words": panels.keep_top_words,
    "word-totals": panels.keep_word_totals,
    "sessions": panels.keep_sessions,
    "metrics": monitor.record_metrics,
    "frequent-words": monitor.track_frequent_words,
    "suppress-repeats": repeats.suppress_repeats,
    "pickups": pickups.match_pickups,
    "quarantine": history.quarantine_rejects,
    "summarize": history.summarize_days,
    "remember": history.remember_headlines,
    "story-links": crawl.save_story_links,
    "frontier": crawl.save_frontier,
    "scrape": stories.scrape_stories,
    "catalog": stories.keep_catalog,
    "clean-corpus": corpus.merge_and_clean,
    "repair-corpus": corpus.repair,
    "load-corpus": corpus.load_shards,
    "export-corpus": corpus.export_for_training,
    "train-bias": training.train_bias,
    "train-sentiment": training.train_sentiment,
    "train-category": training.train_category,
    "train-on-encoder": training.train_encoder_classifiers,
    "pages-to-model": training.pages_to_bias_model,
    "score": language.score_table,
    "categorize": language.categorize_table,
    "train-vectors": language.learn_vocabulary,
    "tag": language.tag_headlines,
    "embed": language.embed_in_context,
    "find-topics": language.find_topics,
    "assign-topics": language.assign_topics,
    "search": search_index,
    "query": run_query,
}

# argparse settings by parameter type; any other type is parsed as a plain string.
_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    list[str]: {"nargs": "+"},
}
# Help text is shared because a parameter name has the same meaning in every job.
_OPTION_HELP = {
    "batch_size": "most stored texts in one batch",
    "capacity": "number of word counters",
    "card_class": "HTML class of an outlet's card",
    "centres": "centres.json, as saved by find-topics",
    "clusters": "number of topics",
    "copies_share": "greatest share of the training weight for the copies of one example; 1 for no limit",
    "corpus": "stored corpus of rated articles",
    "cutoff": "keep articles before this day, as YYYY-MM-DD",
    "data": "folder with NAME.parquet for each table",
    "echo": "also print the start of each batch",
    "encoder": "Parquet table of token, token_id and vector",
    "epochs": "passes over the training rows",
    "examples": "CSV of labelled texts",
    "features": "number of buckets into which words are hashed",
    "forum": "name of the forum to follow",
    "listings": "Parquet table of fetched listing pages",
    "loads": "number of steps in which the shards are merged",
    "max_lateness": 'how late a row may arrive, such as "7 days"',
    "memory": "folder for the fingerprints of published headlines",
    "min_count": "fewest uses that give a word a vector",
    "model": "folder of the model",
    "models": "folder that holds the models",
    "name": "name under which the corpus is taken once",
    "networks": "Parquet table of pretrained networks: name, vocabulary, labels and ONNX model",
    "output": "where the job writes",
    "pages": "Parquet table of fetched story pages",
    "posts": "Parquet table of landed forum posts",
    "queries": "keyword queries",
    "responses": "Parquet table of landed feed responses",
    "results": "headlines per query",
    "rows": "rows to print",
    "shards": "the crawl's backups",
    "stories": "Parquet table of fetched story pages",
    "table": "Parquet table to read",
    "tagger": "Parquet table of a trained tagger: feature, value, tag and weight",
    "test": "CSV of test examples",
    "topic": "topic to read: a folder, or kafka://host:port/topic",
    "train": "CSV of training examples",
    "whole_texts": "score a long text passage by passage, not by its start",
    "width": "numbers per vector",
}


@dataclass(frozen=True)
class CommandLine:
    """A CLI with one subcommand per job and help text for each job parameter."""

    name: str
    description: str
    jobs: dict[str, Callable]
    option_help: dict[str, str]

    def parser(self) -> argparse.ArgumentParser:
        """Build the argument parser from the job signatures."""
        parser = argparse.ArgumentParser(prog=self.name, description=self.description)
        subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
        for name, job in self.jobs.items():
            description = inspect.getdoc(job).replace("``", "")
            summary = description.splitlines()[0].replace("%", "%%")
            command = subparsers.add_parser(name, help=summary, description=description)
            for parameter in list(inspect.signature(job).parameters.values())[1:]:
                if parameter.annotation is StreamRunConfig:
                    _add_stream_options(command)
                elif job is run_query and parameter.name == "name":
                    command.add_argument(
                        "name",
                        choices=catalog.queries(),
                        metavar="NAME",
                        help="one of: %(choices)s",
                    )
                else:
                    _add_option(command, parameter, self.option_help[parameter.name])
        return parser

    def run(self, arguments: Sequence[str] | None = None) -> None:
        """Run the selected job. A job with an interval runs until it is stopped or one of its streams fails."""
        options = vars(self.parser().parse_args(arguments))
        job = self.jobs[options.pop("job")]
        trigger_interval = options.get("interval")
        if "checkpoint" in options:
            options["run"] = StreamRunConfig(
                options.pop("checkpoint"),
                options.pop("interval"),
                options.pop("batch_limit"),
            )
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        spark = SparkSession.getActiveSession() or get_session()
        job(spark, **options)
        if trigger_interval:
            spark.streams.awaitAnyTermination()


def _add_option(
    command: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    if parameter.default is parameter.empty:
        option_kwargs = {"required": True, "help": help_text}
    else:
        option_kwargs = {
            "default": parameter.default,
            "help": f"{help_text} (default: %(default)s)",
        }
    flag = f"--{parameter.name.replace('_', '-')}"
    command.add_argument(
        flag, **option_kwargs, **_OPTION_TYPES.get(parameter.annotation, {})
    )


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="folder for the job's positions and state"
    )
    command.add_argument(
        "--interval",
        help='keep running, with a batch every so often, such as "30 seconds"',
    )
    command.add_argument(
        "--batch-limit", type=int, help="most files, or Kafka offsets, in one batch"
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    CommandLine(
        "newslens", "News headline analytics on Apache Spark.", JOBS, _OPTION_HELP
    ).run(arguments)
