"""Approximate nearest neighbour search by cosine similarity between two large tables of ``text`` and ``embedding``.

The index is a hierarchy of tables. The leaf level holds all targets, and each higher level samples one in
``CELL_ROWS`` rows of the level below. Every row is assigned to the cell of its nearest row one level up (its centroid),
so mean cell size is independent of the number of targets. Queries descend the index by beam search, at a cost that
grows with the number of levels. The beam width is calibrated against exact results for a sample of the queries.

The beam widens as the number of targets grows, so queries are never replicated per cell. The small upper levels are
broadcast and searched map-side. The cells of every other level are partitioned into a few large shards, and a query
is sent once to each shard it needs, with the list of cells to probe there.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    first,
    flatten,
    floor,
    get,
    lit,
    log,
    pmod,
    sort_array,
    transform,
    when,
    xxhash64,
)

from newslens.functions.ratings import bias_side
from newslens.models.arrays import list_parent_indices, to_matrix, normalize_rows
from newslens.models.encoder import with_embedding
from newslens.operators.skew import SaltingPlan
from newslens.session import run_concurrently
from newslens.sources.workspace import materialize

CELL_ROWS = 128
NUM_CALIBRATION_QUERIES = 500
# Beam width used to assign targets to cells when building the index.
INDEX_BEAM_WIDTH = 4
# Approximate per-task limits on targets and embedding values (160 MB) in memory. Larger shards are split into tiles.
TILE_ROWS = 625_000
MAX_VALUES_PER_TILE = 20_000_000
# Upper levels with at most this many embedding values (32 MB) are broadcast.
MAX_BROADCAST_NUMBERS = 4_000_000

# Target shard size as a fraction of tile capacity, leaving headroom for skewed cells.
_SHARD_FILL_FACTOR = 0.8
_MAX_SIMILARITIES_PER_CHUNK = 2**21
_MATCH_SCHEMA = "text string, match string, similarity double"
_QUERY_SCHEMA = "text string, embedding array<double>, beam int"
_QUERY_COLUMNS = ["text", "embedding", "beam"]


@dataclass(frozen=True, eq=False)
class _Tile:
    """An in-memory block of one index level. Rows ``bounds[n]:bounds[n + 1]`` belong to ``cells[n]``."""

    cells: np.ndarray
    bounds: np.ndarray
    vectors: np.ndarray
    names: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        """Build a tile from a non-empty table of ``name``, ``embedding`` and ``cell``, sorted by cell."""
        cells, starts = np.unique(rows["cell"].to_numpy(), return_index=True)
        vectors = normalize_rows(to_matrix(rows["embedding"]))
        return cls(
            cells, np.append(starts, len(rows)), vectors, rows["name"].combine_chunks()
        )

    def nearest(
        self, vectors: np.ndarray, cells: pa.ListArray, k: np.ndarray
    ) -> pa.ListArray:
        """Return the ``similarity`` and ``name`` of each unit vector's ``k`` nearest rows within its ``cells``."""
        cell_ids = cells.flatten().to_numpy()
        cell_idx = np.searchsorted(self.cells, cell_ids).clip(max=len(self.cells) - 1)
        in_tile = self.cells[cell_idx] == cell_ids
        query_idx = list_parent_indices(cells)[in_tile]
        cell_idx = cell_idx[in_tile]
        num_candidates = np.bincount(
            query_idx, np.diff(self.bounds)[cell_idx], len(vectors)
        ).astype(np.int64)
        counts = np.minimum(k, num_candidates)
        if counts.max() > 1:
            similarities, indices = self._ranked(
                vectors, query_idx, cell_idx, num_candidates, counts.max()
            )
        else:
            similarities, indices = self._best(vectors, query_idx, cell_idx)
        is_valid = np.arange(indices.shape[1]) < counts[:, None]
        fields = [
            similarities[is_valid].clip(-1, 1),
            self.names.take(indices[is_valid]),
        ]
        matches = pa.StructArray.from_arrays(fields, ["similarity", "name"])
        return pa.ListArray.from_arrays(np.append(0, counts.cumsum()), matches)

    def _best(
        self, vectors: np.ndarray, query_idx: np.ndarray, cell_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's highest cosine similarity and the matching row index, as two column vectors."""
        top_scores = np.full(len(vectors), -np.inf)
        indices = np.zeros(len(vectors), np.int64)
        for probes, start, similarities in self._cosines(vectors, query_idx, cell_idx):
            rows = query_idx[probes]
            nearest = similarities.argmax(axis=1)
            cell_max = similarities[np.arange(len(rows)), nearest]
            indices[rows] = np.where(
                cell_max <= top_scores[rows], indices[rows], start + nearest
            )
            top_scores[rows] = np.maximum(top_scores[rows], cell_max)
        return top_scores[:, None], indices[:, None]

    def _ranked(
        self,
        vectors: np.ndarray,
        query_idx: np.ndarray,
        cell_idx: np.ndarray,
        num_candidates: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's top ``k`` cosine similarities and their row indices, across all its probed cells."""
        top_scores = np.zeros((len(vectors), k))
        indices = np.zeros((len(vectors), k), np.int64)
        sizes = np.diff(self.bounds)[cell_idx]
        query_offsets = num_candidates.cumsum() - num_candidates
        probe_offsets = sizes.cumsum() - sizes
        step = max(1, _MAX_SIMILARITIES_PER_CHUNK // num_candidates.max())
        for low in range(0, len(vectors), step):
            rows = slice(low, low + step)
            chunk = slice(*np.searchsorted(query_idx, [low, low + step]))
            scores = np.full(
                (len(num_candidates[rows]), max(k, num_candidates[rows].max())), -np.inf
            )
            starts = (
                (query_idx[chunk] - low) * scores.shape[1]
                + probe_offsets[chunk]
                - query_offsets[query_idx[chunk]]
            )
            for probes, _, similarities in self._cosines(
                vectors, query_idx[chunk], cell_idx[chunk]
            ):
                scores.ravel()[
                    starts[probes, None] + np.arange(similarities.shape[1])
                ] = similarities
            top_k = scores.argpartition(-k)[:, -k:]
            top_k = np.take_along_axis(
                top_k, np.argsort(-np.take_along_axis(scores, top_k, 1)), 1
            )
            candidate_idx = query_offsets[rows, None] + top_k
            probe_idx = np.searchsorted(probe_offsets, candidate_idx, "right") - 1
            top_scores[rows] = np.take_along_axis(scores, top_k, 1)
            indices[rows] = (
                self.bounds[cell_idx[probe_idx]]
                + candidate_idx
                - probe_offsets[probe_idx]
            )
        return top_scores, indices

    def _cosines(
        self, vectors: np.ndarray, query_idx: np.ndarray, cell_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (probe indices, cell start offset, query-by-row similarity matrix) for each cell, in chunks."""
        order = np.argsort(cell_idx)
        for cell, span in _iter_group_slices(cell_idx[order]):
            start, end = self.bounds[cell : cell + 2]
            step = max(1, _MAX_SIMILARITIES_PER_CHUNK // (end - start))
            for low in range(span.start, span.stop, step):
                probes = order[low : min(low + step, span.stop)]
                yield probes, start, vectors[query_idx[probes]] @ self.vectors[
                    start:end
                ].T


@dataclass(frozen=True, eq=False)
class _ShardedLevel:
    """A materialized level (``name``, ``embedding``, ``cell``, ``shard``) with a salting plan for oversized shards."""

    rows: DataFrame
    count: int
    salting: SaltingPlan

    @classmethod
    def of(cls, level_df: DataFrame, num_rows: int, width: int) -> Self:
        """Use the fewest shards that fit in memory, but at least sqrt(cores) to limit query and target replication."""
        tile_rows = min(TILE_ROWS, MAX_VALUES_PER_TILE // width)
        num_cores = level_df.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(num_rows / (_SHARD_FILL_FACTOR * tile_rows)),
            math.isqrt(num_cores),
        )
        sharded_df = level_df.withColumn("shard", pmod("cell", lit(num_shards)))
        return cls(
            sharded_df, num_shards, SaltingPlan.of(sharded_df, ["shard"], tile_rows)
        )


# A row's ``name`` is the ID of its child cell or, at the leaf level, its text. The leaf level is never broadcast.
_Level = Broadcast | _ShardedLevel


def match_opposing_headlines(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Match each distinct left- or right-rated heading to the most similar heading from the other side."""
    sides_df = corpus.select(
        bias_side("bias_rating").alias("side"), col("heading").alias("text")
    )
    df = with_embedding(
        sides_df.where(col("side").isin("left", "right")).distinct(), "text", vocabulary
    )
    df = materialize(df.where(exists("embedding", lambda x: x != 0)))

    def match(side: str, other_side: str) -> DataFrame:
        matches_df = find_nearest_neighbours(
            df.where(col("side") == side), df.where(col("side") == other_side)
        )
        return matches_df.select(lit(side), "*").toDF(
            "side", "heading", "other_heading", "similarity"
        )

    left, right = run_concurrently(
        corpus.sparkSession,
        [partial(match, "left", "right"), partial(match, "right", "left")],
    )
    return left.union(right)


def find_nearest_neighbours(
    queries: DataFrame, targets: DataFrame, slack: float = 0.02, recall: float = 0.98
) -> DataFrame:
    """Return each query ``text`` with its approximate nearest target (``match``) and their exact cosine ``similarity``.

    For roughly a ``recall`` fraction of the queries, the similarity is within ``slack`` of the true maximum. The
    queries are scanned several times, so they should be materialized.
    """
    # Deduplicate by embedding, since targets with the same vector are interchangeable.
    deduped_df = materialize(
        targets.groupBy("embedding").agg(F.min("text").alias("text"))
    )
    query_df = queries.select("text", "embedding")
    sample = query_df.orderBy(xxhash64("text")).limit(NUM_CALIBRATION_QUERIES).toArrow()
    if not len(sample) or not (
        levels := _build_index_levels(deduped_df, len(sample["embedding"][0]))
    ):
        return queries.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    beam_width = (
        _calibrate_beam_width(sample, levels, slack, recall) if len(levels) > 1 else 1
    )
    routed_df = _route_queries(
        query_df.withColumn("beam", lit(beam_width)), levels[:-1]
    )
    matches_df = _search_shards(routed_df, levels[-1], whole_beam=False).withColumn(
        "best", get("found", 0)
    )
    return matches_df.select("text", col("best.name").alias("match"), "best.similarity")


def _build_index_levels(targets: DataFrame, width: int) -> list[_Level]:
    """Build the index levels top-down. Each target's highest level is derived from a hash of its text."""
    uniform_hash = (pmod(xxhash64(lit("level"), "text"), lit(2**53)) + 1) / 2**53
    max_level = floor(-log(uniform_hash) / math.log(CELL_ROWS))
    level_counts = dict(targets.groupBy(max_level).count().collect())
    levels, num_rows = [], 0
    for level in reversed(range(max(level_counts, default=-1) + 1)):
        df = targets.where(max_level >= level).withColumn("beam", lit(INDEX_BEAM_WIDTH))
        # Assign each centroid to its own cell, even on a tie, so that no query is routed to an empty cell.
        cell = when(max_level > level, F.hash("text")).otherwise(get("cells", 0))
        name = F.hash("text") if level else col("text")
        level_df = _route_queries(df, levels, whole_beam=False).select(
            name.alias("name"), "embedding", cell.alias("cell")
        )
        num_rows += level_counts.get(level, 0)
        if level and num_rows * width <= MAX_BROADCAST_NUMBERS:
            levels.append(
                targets.sparkSession.sparkContext.broadcast(
                    level_df.toArrow().sort_by("cell")
                )
            )
        else:
            levels.append(_ShardedLevel.of(materialize(level_df), num_rows, width))
    return levels


def _route_queries(
    queries: DataFrame, levels: Sequence[_Level], whole_beam: bool = True
) -> DataFrame:
    """Route rows of ``text``, ``embedding`` and ``beam`` through ``levels`` and add the ``cells`` to probe next.

    Each query gets up to ``beam`` cells if ``whole_beam`` is set, otherwise only the nearest one.
    """
    broadcasts = [level for level in levels if isinstance(level, Broadcast)]
    top1_flags = [not whole_beam and level is levels[-1] for level in levels]

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [_Tile.of(level.value) for level in broadcasts]
        for batch in batches:
            vectors = normalize_rows(to_matrix(batch["embedding"]))
            cells = batch["cells"]
            beams = batch["beam"].to_numpy()
            for tile, top1_only in zip(tiles, top1_flags):
                matches = tile.nearest(
                    vectors, cells, np.ones_like(beams) if top1_only else beams
                )
                cells = pa.ListArray.from_arrays(
                    matches.offsets, matches.values.field("name")
                )
            yield batch.select(_QUERY_COLUMNS).append_column("cells", cells)

    routed_df = queries.select(*_QUERY_COLUMNS, lit([0]).alias("cells"))
    routed_df = routed_df.withColumn(
        "embedding", col("embedding").cast("array<double>")
    )
    if broadcasts:
        routed_df = routed_df.mapInArrow(
            route_batches, f"{_QUERY_SCHEMA}, cells array<int>"
        )
    for level, top1_only in zip(
        levels[len(broadcasts) :], top1_flags[len(broadcasts) :]
    ):
        nearest_df = _search_shards(routed_df, level, whole_beam=not top1_only)
        routed_df = materialize(
            nearest_df.select(*_QUERY_COLUMNS, col("found.name").alias("cells"))
        )
    return routed_df


def _search_shards(
    routed_df: DataFrame, level: _ShardedLevel, whole_beam: bool
) -> DataFrame:
    """Return each query's nearest rows in its ``cells`` as ``found``, keeping one per tile unless ``whole_beam``.

    Each task loads a tile and then streams queries against it, so tile replication does not grow with the number of
    queries. Each shard's queries are hashed into only as many partitions (``lane``) as needed to use all cores.
    """
    num_shards = lit(level.count)
    num_lanes = math.ceil(
        routed_df.sparkSession.sparkContext.defaultParallelism / level.count
    )
    shard_ids = array_distinct(transform("cells", lambda cell: pmod(cell, num_shards)))
    shard_cells = F.filter("cells", lambda cell: pmod(cell, num_shards) == col("shard"))
    query_df = level.salting.replicate(
        routed_df.withColumn("shard", explode(shard_ids)), "piece"
    ).withColumns(
        {
            "cells": shard_cells,
            "lane": pmod(F.hash("text"), lit(num_lanes)),
            "asks": lit(1),
        }
    )
    index_df = level.salting.scatter(level.rows, "piece").withColumn(
        "lane", explode(lit(list(range(num_lanes))))
    )
    partitioned_df = (
        query_df.unionByName(
            index_df.withColumn("asks", lit(0)), allowMissingColumns=True
        )
        .withColumn(
            "turn", 2 * (col("piece") * num_shards + col("shard")) + col("asks")
        )
        .withColumn(
            "task",
            pmod(col("shard") + col("piece"), num_shards) * num_lanes + col("lane"),
        )
        .drop("shard", "piece", "lane", "asks")
        .repartitionById(level.count * num_lanes, "task")
        .sortWithinPartitions("turn", "cell")
    )
    result_type = f"array<struct<similarity: double, name: {level.rows.schema['name'].dataType.simpleString()}>>"
    matches_df = partitioned_df.mapInArrow(
        partial(_search_tiles, whole_beam), f"{_QUERY_SCHEMA}, found {result_type}"
    )
    top_matches = F.slice(
        sort_array(flatten(collect_list("found")), asc=False), 1, col("beam")
    )
    # A query's rows come from different tasks, so partial aggregation before the shuffle would gain nothing.
    by_query = matches_df.repartition("text", "beam").groupBy("text", "beam")
    return by_query.agg(
        first("embedding").alias("embedding"), top_matches.alias("found")
    )


def _search_tiles(
    whole_beam: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a tile from the rows of each even ``turn`` and search it with the queries of ``turn + 1``."""
    chunks = (
        (key, batch[span])
        for batch in batches
        for key, span in _iter_group_slices(batch["turn"].to_numpy())
    )
    tile, tile_key = None, None
    for key, group in groupby(chunks, itemgetter(0)):
        if key % 2 == 0:
            tile = _Tile.of(
                pa.Table.from_batches([rows for _, rows in group]).combine_chunks()
            )
            tile_key = key
        elif key - 1 == tile_key:
            for _, rows in group:
                k = (
                    rows["beam"].to_numpy()
                    if whole_beam
                    else np.ones(len(rows), np.int64)
                )
                matches = tile.nearest(
                    normalize_rows(to_matrix(rows["embedding"])), rows["cells"], k
                )
                yield rows.select(_QUERY_COLUMNS).append_column("found", matches)


def _iter_group_slices(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over (value, slice) pairs, one for each distinct value in a sorted array."""
    unique_values, starts = np.unique(values, return_index=True)
    return zip(
        unique_values.tolist(),
        (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)])),
    )


def _calibrate_beam_width(
    sample: pa.Table, levels: Sequence[_Level], slack: float, recall: float
) -> int:
    """Find the smallest power-of-two beam width that reaches ``recall`` on the sample, with tolerance ``slack``."""
    targets = levels[-1].rows
    vectors = normalize_rows(to_matrix(sample["embedding"]))
    truth_df = materialize(
        _find_matching_cells(
            targets, vectors, _compute_max_similarities(targets, vectors) - slack
        )
    )
    indexed_sample = pa.table(
        {"text": np.arange(len(sample)).astype(str), "embedding": sample["embedding"]}
    )
    query_df = targets.sparkSession.createDataFrame(indexed_sample)
    beams = [1, 2, 4, 8, 16]
    num_targets = targets.count()
    while beams[0] < num_targets:
        routed_df = _route_queries(
            query_df.withColumn("beam", explode(lit(beams))), levels[:-1]
        )
        probes = routed_df.select(
            col("text").cast("bigint").alias("query"),
            "beam",
            explode("cells").alias("cell"),
        )
        hits_df = (
            probes.join(truth_df, ["query", "cell"], "left_semi")
            .groupBy("beam")
            .agg(count_distinct("query"))
        )
        if passing_beams := [
            beam for beam, count in hits_df.collect() if count / len(sample) >= recall
        ]:
            return min(passing_beams)
        beams = [2 * beams[-1], 4 * beams[-1]]
    return num_targets


def _find_matching_cells(
    targets: DataFrame, query_vectors: np.ndarray, thresholds: np.ndarray
) -> DataFrame:
    """Pair each ``query`` index with every ``cell`` containing a target that meets the query's similarity threshold."""

    def find_batch_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, queries = np.nonzero(
                normalize_rows(to_matrix(batch["embedding"])) @ query_vectors.T
                >= thresholds
            )
            yield pa.record_batch({"query": queries, "cell": batch["cell"].take(rows)})

    return (
        targets.select("embedding", "cell")
        .mapInArrow(find_batch_cells, "query bigint, cell int")
        .distinct()
    )


def _compute_max_similarities(
    targets: DataFrame, query_vectors: np.ndarray
) -> np.ndarray:
    def compute_batch_maxima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maxima = (
                normalize_rows(to_matrix(batch["embedding"])) @ query_vectors.T
            ).max(axis=0)
            yield pa.record_batch({"query": np.arange(len(maxima)), "value": maxima})

    maxima_df = targets.select("embedding").mapInArrow(
        compute_batch_maxima, "query bigint, value double"
    )
    return (
        maxima_df.groupBy("query").max("value").toArrow().sort_by("query")[1].to_numpy()
    )
