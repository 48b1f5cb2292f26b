"""Tests for file I/O, topics and upsert tables."""

import gzip
from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from newslens.operators.ranking import latest_per_key
from newslens.sources import storage, tables, text_files, workspace
from newslens.sources.batches import Batch
from newslens.sources.topics import HeadlineTopic, ProcessedTopic, parse_kafka_location
from newslens.sources.upserts import UpsertTable
from tests.odd_tables import TEXTS
from tests.support import assert_rows_equal, make_timestamp, make_dataframe

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("\",|\\\r\n \t#'\x00\ufeffaé🎉") | st.characters(codec="utf-8"),
    max_size=8,
)


@pytest.mark.parametrize(
    ("sep", "header"), [(text_files.PIPE, True), (text_files.COMMA, False)]
)
@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, min_size=30, max_size=60))
@example(texts=TEXTS)
@example(texts=["\r", "a\r\nb", "\n", '"', '""', '\\"', '"a', 'a"', '",', '"|"', '" "'])
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, sep, header, texts):
    path = str(tmp_path_factory.mktemp("csv") / "rows")
    schema = "first string, number int, last string"
    rows = [(text, number, text) for number, text in enumerate(texts)]
    text_files.write_csv(make_dataframe(spark, schema, rows), path, sep, header)
    expected = [(first or None, number, last or None) for first, number, last in rows]
    assert_rows_equal(text_files.read_csv(spark, path, schema, sep, header), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_headerless_csv_supports_all_line_endings(spark, tmp_path, line_end):
    (tmp_path / "a.csv").write_bytes(
        f'positive,"a, b"{line_end}negative,c{line_end}'.encode()
    )
    assert_rows_equal(
        text_files.read_csv(spark, str(tmp_path), header=False),
        [("positive", "a, b"), ("negative", "c")],
    )


def test_headerless_csv_detects_line_endings_per_file_regardless_of_first_record(
    spark, tmp_path
):
    long_text = "x" * 200_000
    contents = [
        f'a,"{long_text}\r\ny"\nb,fine\n',
        'c,"two\nlines"\r\nd,ok\r\n',
        'e,5" nail\r\nf,"q"\r\n',
        "g,last",
        "",
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
    expected_texts = [
        f"{long_text}\r\ny",
        "fine",
        "two\nlines",
        "ok",
        '5" nail',
        "q",
        "last",
    ]
    assert_rows_equal(
        text_files.read_csv(spark, str(tmp_path), header=False),
        zip("abcdefg", expected_texts),
    )


def test_reads_csv_with_very_long_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{'n' * 20_000},last\n1,2\n")
    assert_rows_equal(
        text_files.read_csv_by_name(spark, [str(tmp_path)]).select("last"), [("2",)]
    )


def test_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(',url,heading\n0,u1,"two\nlines"\n')
    (tmp_path / "b [copy] 100%.csv").write_bytes(
        "\ufeffheading,url,tags\r\nh2,u2,[]\r\n".encode()
    )
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "c.csv.gz").write_bytes(gzip.compress(b"url\nu3\nu3\n"))
    (tmp_path / "later" / "empty.csv").touch()
    merged_df = text_files.read_csv_by_name(spark, [str(tmp_path)])
    assert merged_df.columns == ["Unnamed: 0", "url", "heading", "tags"]
    assert_rows_equal(
        merged_df,
        [
            ("0", "u1", "two\nlines", None),
            (None, "u2", "h2", "[]"),
            *[(None, "u3", None, None)] * 2,
        ],
    )


def test_link_list_preserves_duplicates(spark, tmp_path):
    links_df = make_dataframe(spark, "url string", [("https://a.example/é?x=1#y",)] * 2)
    text_files.write_link_list(links_df, str(tmp_path / "list"))
    assert_rows_equal(
        text_files.read_link_list(spark, str(tmp_path / "list")), links_df
    )


def test_writes_are_atomic_and_idempotent(spark, tmp_path):
    path = str(tmp_path / "new" / "result.json")
    with pytest.raises(ZeroDivisionError), storage.drafted(spark, path) as staging_path:
        storage.write_json(spark, staging_path, "half")
        raise ZeroDivisionError
    assert not storage.exists(spark, path)
    assert storage.write_once(
        spark, path, partial(storage.write_json, spark, value={"é": 1})
    )
    assert not storage.write_once(
        spark, path, partial(storage.write_json, spark, value="again")
    )
    assert storage.read_json(spark, path) == {"é": 1}
    with pytest.raises(FileExistsError), storage.drafted(spark, path):
        pass


def test_file_backed_topic_publishes_each_batch_once(spark, tmp_path):
    topic = HeadlineTopic(spark, str(tmp_path))
    headlines_df = make_dataframe(
        spark,
        "source string, text string",
        [("a.example", "É"), (None, ""), ("a.example", None)],
    )
    assert [
        topic.publish(headlines_df, batch)
        for batch in (Batch(1, 0), Batch(1, 0), Batch(2, 0))
    ] == [True, False, True]
    assert topic.sent == 4
    assert topic.read().select("message_id").distinct().count() == 4
    assert_rows_equal(topic.read_as_text(), [("a.example", "É"), ("key", "")] * 2)


def test_parse_kafka_location():
    broker_options = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    assert parse_kafka_location("kafka://one:9092,two:9092/news") == (
        "news",
        broker_options,
    )
    assert parse_kafka_location("kafka://one:9092,two:9092/news?minPartitions=9") == (
        "news",
        broker_options | {"minPartitions": "9"},
    )
    assert parse_kafka_location("hdfs://cluster/topics/news") is None
    with pytest.raises(ValueError, match="expected kafka"):
        parse_kafka_location("kafka://one:9092")


def test_messages_round_trip_through_kafka_records(spark):
    def simulate_kafka_round_trip(topic_cls, rows):
        records_df = topic_cls.to_kafka(topic_cls.encode(rows, Batch(77, 3)))
        broker_metadata = [
            "2 AS partition",
            "5L AS offset",
            "timestamp_seconds(0) AS timestamp",
        ]
        return topic_cls.from_kafka(records_df.selectExpr("*", *broker_metadata))

    message_id = (2 << 47) + 5
    epoch = datetime.fromtimestamp(0, make_timestamp().tzinfo)
    headline_df = simulate_kafka_round_trip(
        HeadlineTopic, make_dataframe(spark, "source string, text string", [("a", "É")])
    )
    assert_rows_equal(headline_df, [(message_id, epoch, b"a", "É".encode())])
    processed_df = simulate_kafka_round_trip(
        ProcessedTopic, make_dataframe(spark, "payload string", [("{}",)])
    )
    assert_rows_equal(processed_df, [(message_id, 77, 3, epoch, "{}")])


def newest_versions(rows):
    return latest_per_key(rows, ["key"], ["version"])


def test_upserts_are_correct_after_compaction_retries_and_failed_loads(spark, tmp_path):
    schema = "key string, version int"
    table = UpsertTable(spark, str(tmp_path), schema, newest_versions, compact_after=2)
    assert_rows_equal(table.read(), [])
    loads = [
        [("a", 1), ("a", 2)],
        [("b", 5)],
        [("a", 3), ("b", 4)],
        [(None, 1)],
        [("c", 1)],
    ]
    for load_id, rows in enumerate(loads):
        assert table.upsert(make_dataframe(spark, schema, rows), load_id)
    assert not table.upsert(make_dataframe(spark, schema, [("a", 9)]), 0)
    with pytest.raises(Exception, match="executor lost"):
        failing_expr = "if(id < 8, 9, raise_error('executor lost')) AS version"
        table.upsert(spark.range(9).selectExpr("'a' AS key", failing_expr), 5)
    assert len(list(tmp_path.glob("generation-*"))) > 1
    assert_rows_equal(table.read(), [("a", 3), ("b", 5), ("c", 1), (None, 1)])


def test_stream_deletes_only_its_own_old_generations(spark, tmp_path):
    schema = "key string, version int"
    table = UpsertTable(spark, str(tmp_path), schema, newest_versions, compact_after=1)
    for batch_id in range(6):
        assert table.upsert(
            make_dataframe(spark, schema, [(f"k{batch_id % 3}", batch_id)]),
            Batch(1, batch_id),
        )
    assert not table.upsert(make_dataframe(spark, schema, [("k0", 9)]), Batch(1, 5))
    assert sorted(
        int(generation_dir.name[-8:])
        for generation_dir in tmp_path.glob("generation-*")
    ) == [0, 4, 5]
    assert_rows_equal(table.read(), [("k0", 3), ("k1", 4), ("k2", 5)])


def test_compaction_is_deferred_while_loads_are_small_relative_to_base(
    spark, tmp_path, monkeypatch
):
    def make_versioned_df(num_keys: int, version: int):
        return spark.range(num_keys).selectExpr(
            "md5(string(id)) AS key", f"{version} AS version"
        )

    monkeypatch.setattr("newslens.sources.upserts._OPEN_COST_BYTES", 0)
    table = UpsertTable(
        spark,
        str(tmp_path),
        "key string, version int",
        newest_versions,
        compact_after=2,
    )
    table.upsert(make_versioned_df(5000, 0), "first")
    table.compact()
    generation_counts = []
    for version, num_keys in enumerate([1, 1, 5000, 1], start=1):
        table.upsert(make_versioned_df(num_keys, version), version)
        generation_counts.append(len(list(tmp_path.glob("generation-*"))))
    assert generation_counts == [2, 2, 2, 3]
    assert_rows_equal(table.read().groupBy("version").count(), [(3, 4999), (4, 1)])


@pytest.mark.parametrize(
    ("rows_per_group", "split_bytes", "shuffled"),
    [(200_000, 2**10, True), (500, 2**22, True), (500, 2**10, False)],
)
def test_read_parquet_repartitions_only_with_too_few_row_groups_or_splits(
    spark, tmp_path, capsys, monkeypatch, rows_per_group, split_bytes, shuffled
):
    monkeypatch.setattr(tables, "_MIN_SPLIT_BYTES", split_bytes)
    path = tmp_path / "a 100%.parquet"
    pq.write_table(
        pa.table({"id": range(200_000)}), path, row_group_size=rows_per_group
    )
    df = tables.read_parquet(spark, str(path), "id bigint", spread=True)
    df.explain()
    assert ("RoundRobinPartitioning" in capsys.readouterr().out) == shuffled
    assert df.count() == 200_000


def test_work_folders_are_created_in_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(workspace.create_work_folder(spark, "test")).parent == Path(
        checkpoint_dir
    )


def test_create_work_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_work_folder(cluster_session, "test")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(workspace.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        workspace.collect_bounded(spark.range(4), 3, "rows")
