"""Near-duplicate detection using 64-bit SimHash fingerprints.

Fingerprints are deduplicated and shuffled into the buckets of a ``pigeonring.Ring``. Tasks build edges between similar
fingerprints in each bucket, and connected components merges the edges across buckets. Texts are never compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from newslens.functions.columns import ColumnOrName
from newslens.llm.batches import batch_udf, rebatch_by_key
from newslens.llm.pigeonring import FINGERPRINT_BITS, Buckets, NearDuplicateSearch, Ring
from newslens.operators.graphs import connected_components, contract_links
from newslens.operators.skew import salted_join
from newslens.session import shuffle_partitions
from newslens.sources.workspace import materialize

HASH_SEED = 42
# Larger buckets are split into chunks of about this many fingerprints, and each pair of chunks forms a tile.
TILE_ROWS = 32_768
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a BIGINT SimHash: a bit is set if it is set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words is a single shingle. Null and blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(
            [_fingerprint(content, shingle_words) for content in contents], pa.int64()
        )

    return batch_udf(compute_fingerprints, "bigint")(text)


def _fingerprint(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        "<u8",
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)).ravel(),
        minlength=8 * 256,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def near_duplicate_groups(
    docs: DataFrame,
    text: ColumnOrName = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint 0, which is matched like any other. Each id must identify a single text. Duplicate rows each get the
    same result, and rows with a null id are dropped.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    fingerprints = valid_docs.select(
        col("doc_id").cast("bigint"),
        fingerprint(text, shingle_words).alias("fingerprint"),
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def group_fingerprints(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add ``component_id`` to materialized ``(doc_id, fingerprint)`` rows, searching only distinct fingerprints."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    # Materialize the edges so each task needs only one Python worker; a second would hold executor memory indefinitely.
    edges = materialize(_build_edges(nodes, Ring.for_size(nodes.count(), max_distance)))
    components = connected_components(edges)
    groups = nodes.join(components, "node", "left")
    lookup = groups.select(
        "fingerprint", coalesce("component", "node").alias("component_id")
    )
    return salted_join(fingerprints, materialize(lookup), ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest ``doc_id`` per ``near_duplicate_groups`` group.

    Documents are joined only against the duplicate ids. If those are small enough to broadcast once materialized, no
    text is shuffled.
    """
    groups = near_duplicate_groups(docs, "text", shingle_words, max_distance)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    duplicate_ids = materialize(
        groups.groupBy("doc_id")
        .agg(is_canonical, count("*").alias("n"))
        .where("NOT leads OR n > 1")
    )
    rows = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    unique_docs = rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    repeated_canonical_ids = duplicate_ids.where("leads")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    ranked_duplicates = rows.join(
        repeated_canonical_ids, "doc_id", "left_semi"
    ).withColumn("copy", row_number)
    return unique_docs.union(ranked_duplicates.where("copy = 1").select("row.*"))


def _build_edges(nodes: DataFrame, ring: Ring) -> DataFrame:
    """Build enough edges to connect all near-duplicate nodes, with at most one edge per bucket row."""
    probes = [
        struct(
            xxhash64(
                lit(probe_index), col("fingerprint").bitwiseAND(_to_signed(mask))
            ).alias("bucket"),
            lit(start).cast("tinyint").alias("start"),
        )
        for probe_index, (start, mask) in enumerate(ring.probes())
    ]
    tiles = _tile_oversized_buckets(
        nodes.select("node", "fingerprint", inline(array(*probes)))
    )
    sorted_tiles = tiles.repartition(
        shuffle_partitions(nodes.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_links(
            filter(
                len,
                map(
                    partial(_build_bucket_edges, ring),
                    rebatch_by_key(batches, "bucket"),
                ),
            )
        )

    return sorted_tiles.mapInArrow(build_partition_edges, "node bigint, parent bigint")


def _to_signed(unsigned: int) -> int:
    return unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)


def _tile_oversized_buckets(rows: DataFrame) -> DataFrame:
    """Split each oversized bucket into tiles of bounded size, so that every pair of its rows shares a tile."""
    chunk_counts = rows.groupBy("bucket").agg(
        ceil(count("*") / TILE_ROWS).alias("pieces")
    )
    oversized = materialize(chunk_counts.where("pieces > 1"))
    with_chunk_counts = rows.join(oversized, "bucket", "left").fillna({"pieces": 1})
    chunk_id = pmod(xxhash64("fingerprint"), "pieces")
    replicated = with_chunk_counts.withColumn(
        "other", explode(sequence(lit(0), col("pieces") - 1))
    )
    tile_id = xxhash64("bucket", least(chunk_id, "other"), greatest(chunk_id, "other"))
    return replicated.select(tile_id.alias("bucket"), "start", "fingerprint", "node")


def _build_bucket_edges(ring: Ring, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root row to its component's first row in the bucket. Expects bucket-sorted rows."""
    indices = np.arange(len(rows))
    nodes = rows["node"].to_numpy()
    search = NearDuplicateSearch(
        ring, rows["fingerprint"].to_numpy().view(np.uint64), rows["start"].to_numpy()
    )
    search.connect(
        Buckets(indices, np.unique(rows["bucket"].to_numpy(), return_counts=True)[1])
    )
    has_parent = search.roots != indices
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[search.roots[has_parent]]}
    )
