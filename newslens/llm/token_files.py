"""Read and write a tokenized corpus as entropy-coded files, in ascending ``doc_id`` order.

    frequencies.bin  the frequency table shared by all blocks, built from corpus-wide id counts
    blocks/          one Parquet file per shard and one row per block of whole documents: ``shard``, ``position`` of
                     its first id in the shard, ``n_tokens``, ``doc_ids``, ``lengths`` and the ``rans`` ``payload``
    manifest.json    the starting token offset of each shard in the corpus

Parquet is only a container, so that Spark can commit the files safely on any file system and split them across tasks.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from newslens.functions.columns import ColumnOrName
from newslens.llm.batches import (
    to_list_array,
    batch_udf,
    checksums,
    list_offsets,
    lengths_to_offsets,
    iter_slices,
)
from newslens.llm.rans import Coder, FrequencyTable
from newslens.models.arrays import sum_over_batches
from newslens.session import shuffle_partitions
from newslens.sources import storage
from newslens.sources.tables import read_parquet
from newslens.sources.workspace import create_work_folder

IDS_PER_BLOCK = 2**21
IDS_PER_SHARD = 2**26
_BLOCKS_SCHEMA = "shard int, position bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, payload binary"
# Payloads are few, large and incompressible, so the writer must check its buffer size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_size: int,
    ids: ColumnOrName = "ids",
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Atomically write each document's ``ids`` to a new directory at ``path``.

    Null lists are treated as empty, and an empty input produces a directory with no blocks. Each row is a document:
    a null ``doc_id`` sorts first, and ties are broken by content. A block is flushed once it reaches ``block_ids`` ids;
    documents are never split, so it may exceed that size. A null or out-of-vocabulary id fails the job.
    """
    spark = docs.sparkSession
    id_type = np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")
    packed = docs.select(
        col("doc_id").cast("bigint"),
        batch_udf(partial(_pack, id_type), "binary")(ids).alias("ids"),
    )
    # Stage the ids: they are expensive to compute, and counting, range sampling and sorting each read them.
    staging_path = f"{create_work_folder(spark, 'tokens')}/ids"
    packed.write.parquet(staging_path, compression="zstd")
    staged = read_parquet(spark, staging_path, packed.schema)

    [counts] = sum_over_batches(
        staged.select("ids"),
        partial(_count, id_type, vocabulary_size),
        [(vocabulary_size,)],
    )
    table = FrequencyTable.of_counts(counts)
    num_shards = max(shuffle_partitions(spark), math.ceil(counts.sum() / IDS_PER_SHARD))
    sorted_docs = staged.repartitionByRange(num_shards, "doc_id").sortWithinPartitions(
        "doc_id", "ids"
    )
    encode = partial(_encode_shard, table, id_type, block_ids)
    blocks = sorted_docs.withColumn("shard", spark_partition_id()).mapInArrow(
        encode, _BLOCKS_SCHEMA
    )
    with storage.drafted(spark, path) as temp_path:
        blocks.write.options(**_PARQUET_OPTIONS).parquet(f"{temp_path}/blocks")
        sizes = dict(
            read_parquet(spark, f"{temp_path}/blocks", _BLOCKS_SCHEMA)
            .groupBy("shard")
            .sum("n_tokens")
            .collect()
        )
        starts = lengths_to_offsets(
            np.array(
                [sizes.get(shard, 0) for shard in range(max(sizes, default=0) + 1)]
            )
        )
        storage.write_bytes(spark, f"{temp_path}/frequencies.bin", table.to_bytes())
        storage.write_json(
            spark,
            f"{temp_path}/manifest.json",
            {"format": "rans-1", "shard_starts": starts.tolist()},
        )


def _pack(id_type: np.dtype, lists: pa.Array) -> pa.Array:
    """Pack each id list into a binary value, which Spark stores and shuffles much faster than an array."""
    ids = lists.flatten().cast(pa.from_numpy_dtype(id_type)).to_numpy()
    offsets = pa.array(list_offsets(lists) * id_type.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lists), [None, offsets.buffers()[1], pa.py_buffer(ids)]
    )


def _unpack(id_type: np.dtype, packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), id_type)


def _count(
    id_type: np.dtype, vocabulary_size: int, batch: pa.RecordBatch
) -> list[np.ndarray]:
    counts = np.zeros(vocabulary_size)
    for packed in iter_slices(batch["ids"]):
        slice_counts = np.bincount(_unpack(id_type, packed), minlength=vocabulary_size)
        if len(slice_counts) > vocabulary_size:
            raise ValueError(
                f"id {len(slice_counts) - 1} is outside a vocabulary of {vocabulary_size}"
            )
        counts += slice_counts
    return [counts]


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer documents and yield a batch as soon as their ids reach ``block_bytes``. The last batch may be smaller."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = np.cumsum(pc.binary_length(batch["ids"]).to_numpy())
            num_rows = min(
                np.searchsorted(cumulative_bytes, remaining_bytes) + 1, len(batch)
            )
            buffered.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], block_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _encode_shard(
    table: FrequencyTable,
    id_type: np.dtype,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder, position = Coder(table), 0
    for docs in _rebatch_into_blocks(batches, block_ids * id_type.itemsize):
        ids = _unpack(id_type, docs["ids"])
        single_list_offsets = np.array([0, len(docs)])
        lengths = (
            pc.binary_length(docs["ids"]).to_numpy().astype(np.int64)
            // id_type.itemsize
        )
        yield pa.record_batch(
            {
                "shard": docs["shard"][:1],
                "position": [position],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(single_list_offsets, docs["doc_id"]),
                "lengths": to_list_array(single_list_offsets, lengths),
                "payload": [coder.encode(ids)],
            }
        )
        position += len(ids)


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    If ``start`` or ``end`` is given, only documents that begin in ``[start, end)`` are decoded, from the nearest
    checkpoints. Corrupt ids raise ``rans.CorruptDataError``.
    """
    return _read(
        spark,
        path,
        start,
        end,
        "ids array<int>",
        lambda ids, offsets: to_list_array(offsets, ids),
    )


def audit_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode and verify all documents like ``read_token_files``, but return ``ids_crc32`` instead of the ids."""
    return _read(spark, path, 0, None, "ids_crc32 bigint", checksums)


def _read(
    spark: SparkSession,
    path: str,
    start: int,
    end: int | None,
    column_ddl: str,
    build_column: Callable,
) -> DataFrame:
    table = FrequencyTable.from_bytes(
        storage.read_bytes(spark, f"{path}/frequencies.bin")
    )
    shard_starts = np.array(
        storage.read_json(spark, f"{path}/manifest.json")["shard_starts"]
    )
    token_range = [start, shard_starts[-1] + 1 if end is None else end]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)
        for batch in batches:
            for shard, position, _, doc_ids, lengths, payload in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                starts = shard_starts[shard.as_py()] + position.as_py() + offsets[:-1]
                first, last = np.searchsorted(starts, token_range)
                if first < last:
                    ids = coder.decode(payload.as_py(), offsets[first], offsets[last])
                    columns = [
                        values[first:last]
                        for values in (doc_ids.values, starts, lengths.values)
                    ]
                    output_col = build_column(
                        ids, offsets[first : last + 1] - offsets[first]
                    )
                    yield pa.record_batch(
                        [*columns, output_col],
                        ["doc_id", "start", "n_tokens", column_ddl.split()[0]],
                    )

    start_index, end_index = np.searchsorted(shard_starts, token_range).tolist()
    blocks = read_parquet(spark, f"{path}/blocks", _BLOCKS_SCHEMA).where(
        col("shard").between(start_index - 1, end_index - 1)
    )
    return blocks.mapInArrow(
        decode, f"doc_id bigint, start bigint, n_tokens bigint, {column_ddl}"
    )
