"""Conversion between the processed topic's JSON messages and typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    sha2,
    size,
    unhex,
    when,
)

from newslens.functions.columns import first_label
from newslens.functions.dates import utc_day
from newslens.functions.payloads import (
    COUNT_FIELDS,
    HEADLINE_FIELDS,
    count_json,
    headline_json,
    parse_json_object,
)
from newslens.operators.ranking import latest_per_key
from newslens.operators.skew import salted_join
from newslens.sources.workspace import materialize

HEADLINE = "headline"
COUNT = "count"
INVALID = "invalid"

RECORD_FIELDS = {**HEADLINE_FIELDS, **COUNT_FIELDS}
RECORD_SCHEMA = ", ".join(
    [
        "message_id bigint, run_id bigint, batch_no bigint, written_at timestamp, kind string",
        *[f"{name} {data_type}" for name, data_type in RECORD_FIELDS.items()],
        "raw string",
    ]
)


def encode_records(labelled: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Serialize labelled headlines and word counts into a single JSON ``payload`` column, without a type tag."""
    return labelled.select(headline_json().alias("payload")).union(
        word_counts.select(count_json())
    )


def with_parsed_record(messages: DataFrame) -> DataFrame:
    """Add a ``record`` struct of the payload's ``RECORD_FIELDS``, or null if it is not a valid JSON object."""
    return messages.select(
        "*", parse_json_object("payload", RECORD_FIELDS).alias("record")
    )


def _classify_record(record: Column) -> Column:
    return (
        when(record.isNull(), INVALID)
        .when(record["word"].isNotNull(), COUNT)
        .otherwise(HEADLINE)
        .alias("kind")
    )


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode each message into a ``RECORD_SCHEMA`` row. Payloads that are not JSON objects are kept in ``raw``."""
    record = col("record")
    return with_parsed_record(messages).select(
        "message_id",
        "run_id",
        "batch_no",
        "written_at",
        _classify_record(record),
        "record.*",
        when(record.isNull(), col("payload")).alias("raw"),
    )


def select_headline_records(records: DataFrame) -> DataFrame:
    """Select labelled headlines from decoded or indexed records, keeping the first label of each label list."""
    return records.where(col("kind") == HEADLINE).select(
        "written_at",
        "source",
        "heading",
        first_label("sentiment").alias("sentiment"),
        "category",
        first_label("bias_rating").alias("bias_rating"),
        (size("sentiment") > 0).alias("has_sentiment"),
    )


def select_count_records(records: DataFrame) -> DataFrame:
    """Select word counts from decoded or indexed records. Counts are cumulative within a run, not increments."""
    counts = records.where((col("kind") == COUNT) & col("count").isNotNull())
    return counts.select("run_id", "batch_no", "written_at", "word", "count")


def decode_headlines(messages: DataFrame) -> DataFrame:
    """Decode headline records from messages. Payloads starting with the ``word`` key are skipped before parsing."""
    return select_headline_records(
        decode_records(messages.where(~col("payload").startswith('{"word":"')))
    )


def decode_counts(messages: DataFrame) -> DataFrame:
    """Decode count records, parsing only payloads that may contain the ``word`` key, literal or escaped."""
    payload = col("payload")
    return select_count_records(
        decode_records(
            messages.where(payload.contains('"word"') | payload.contains("\\u00"))
        )
    )


def get_final_counts(messages: DataFrame) -> DataFrame:
    """Return each word's final ``count``. Assumes a single run of this library's jobs, where totals only grow."""
    return decode_counts(messages).groupBy("word").agg(F.max("count").alias("count"))


def deduplicate_retries(messages: DataFrame) -> DataFrame:
    """Drop retried writes of a payload per run and batch. Ties for the earliest write are true repeats and are kept."""
    hashed = messages.withColumn(
        "digest", coalesce(unhex(sha2("payload", 256)), lit(b""))
    )
    keys = ["run_id", "batch_no", "digest"]
    write_times = hashed.groupBy(keys).agg(
        F.min("written_at").alias("first_at"), F.max("written_at").alias("last_at")
    )
    # Few batches are retried, so this table is usually small enough to broadcast, and the payloads are not shuffled.
    retried = materialize(
        write_times.where(col("first_at") < col("last_at")).drop("last_at")
    )
    joined = salted_join(hashed, retried, keys, "left")
    return joined.where(col("written_at") == coalesce("first_at", "written_at")).select(
        messages.columns
    )


def compact(messages: DataFrame) -> DataFrame:
    """Drop retries and superseded counts, and add each message's UTC ``day`` and ``kind``.

    Only the highest count per run, word and day is kept, with ties broken by the smallest message ID.
    """
    columns = [
        "message_id",
        "run_id",
        "batch_no",
        "written_at",
        "day",
        "kind",
        "payload",
    ]
    decoded = with_parsed_record(deduplicate_retries(messages)).withColumns(
        {"day": utc_day("written_at"), "kind": _classify_record(col("record"))}
    )
    records = materialize(decoded.select(*columns, "record.word", "record.count"))
    counts = records.where(col("kind") == COUNT).withColumn(
        "earliness", bitwise_not("message_id")
    )
    daily_counts = latest_per_key(
        counts, ["run_id", "word", "day"], ["count", "earliness"]
    )
    return (
        records.where(col("kind") != COUNT)
        .select(columns)
        .union(daily_counts.select(columns))
    )
