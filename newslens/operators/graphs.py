"""Iterative graph algorithms implemented with joins and aggregations.

High-degree nodes are salted, and lineage is truncated every few iterations by materializing to the shared workspace.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    when,
)

from newslens.operators.skew import SaltingPlan, salted_join
from newslens.session import shuffle_partitions
from newslens.sources.workspace import materialize

# AQE replans all remaining stages after each shuffle, so a long lineage costs more than checkpointing.
CHECKPOINT_INTERVAL = 4
# The broadcast goes through the driver in every iteration. At four values per node, this limit keeps it under 1 MB.
MAX_BROADCAST_NODES = 25_000
# Approximate maximum number of membership rows per task for graphs too large to broadcast.
ROWS_PER_BLOCK = 2_000_000

# Maps node state to rows of incoming contributions (``received``). At least one row per node retains its state.
_FlowFunction = Callable[[DataFrame], DataFrame]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (the minimum connected node ID), given edges as two BIGINT columns.

    Component roots are omitted from the output. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., 2014), whose iteration count grows logarithmically with the longest path.
    """
    parent_edges = _materialize_edges(edges.toDF("node", "parent"))
    while not _is_star_forest(parent_edges):
        parent_edges = _materialize_edges(
            _small_star(materialize(_large_star(parent_edges)))
        )
    return parent_edges.toDF("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize distinct edges from larger to smaller node IDs, contracting each Arrow batch before the shuffle."""
    return materialize(
        edges.mapInArrow(contract_links, "node bigint, parent bigint").distinct()
    )


def contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the minimum node of its connected component within the batch."""
    for batch in batches:
        nodes, edge_indices = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        roots = union_find(np.arange(len(nodes)), edge_indices)
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def union_find(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge ``edges``, a (2, n) index array, into a copy of ``roots`` and return each node's minimum connected index."""
    roots = roots.copy()
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to the parent's minimum neighbour."""
    min_grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "smallest")
    )
    joined = salted_join(edges, min_grandparents, ["parent"], "left")
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return salted_join(edges, min_parents, ["node"]).select(
        child.alias("node"), col("smallest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    by_node = edges.unpivot([], ["node", "parent"], "role", "id").groupBy("id")
    degrees = by_node.agg(
        count("*").alias("links"), bool_or(col("role") == "node").alias("has_parent")
    )
    return degrees.where(col("has_parent") & (col("links") > 1)).isEmpty()


def group_pagerank(
    groups: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Run PageRank on the graph where each group's ``members`` form a clique with the group's edge ``weight``.

    Returns ``member``, ``strength`` (weighted degree) and ``score``, whose relative error is guaranteed to be within
    ``tolerance``. Edges are never enumerated: each member receives its groups' totals minus its own contribution,
    so an iteration is linear in the number of memberships.
    """
    exploded = materialize(
        groups.where(size("members") > 1)
        .withColumns(
            {"group": monotonically_increasing_id(), "others": size("members") - 1}
        )
        .select("group", "weight", "others", explode("members").alias("member"))
    )
    strengths = exploded.groupBy("member").agg(
        F.sum(col("weight") * col("others")).alias("strength")
    )
    nodes = materialize(strengths.withColumn("node", monotonically_increasing_id()))
    memberships = materialize(
        salted_join(exploded, nodes, ["member"]).select("group", "weight", "node")
    )
    node_count, mean_strength = nodes.agg(count("*"), avg("strength")).first()
    # Warm start: in an undirected graph, scores are roughly proportional to weighted degree.
    initial_state = nodes.withColumn(
        "share", (1 - damping) / col("strength") + damping / lit(mean_strength)
    )
    flow_strategy = (
        _block_partitioned_flows
        if node_count > MAX_BROADCAST_NODES
        else _broadcast_flows
    )
    with flow_strategy(memberships) as compute_flows:
        scores = _iterate_pagerank(
            compute_flows, initial_state, damping, tolerance
        ).select("node", "score")
    return nodes.join(scores, "node").select(
        "member", "strength", (col("score") / node_count).alias("score")
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows``, preserving its partitioning, and unpersist it on exit."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _broadcast_flows(memberships: DataFrame) -> Iterator[_FlowFunction]:
    """Yield a flow function for small graphs that broadcasts node state and keeps memberships partitioned by group."""
    inflow = col("weight") * (
        F.sum("share").over(Window.partitionBy("group")) - col("share")
    )
    num_partitions = shuffle_partitions(memberships.sparkSession)
    with _cached(
        memberships.repartition(num_partitions, "group").sortWithinPartitions("group")
    ) as partitioned:
        yield lambda state: partitioned.join(broadcast(state), "node").withColumn(
            "received", inflow
        )


@contextmanager
def _block_partitioned_flows(memberships: DataFrame) -> Iterator[_FlowFunction]:
    """Yield a flow function for large graphs that keeps memberships hash-partitioned into blocks by group.

    Each node sends its ``share`` to its blocks and receives a partial sum from each. No data goes through the
    driver, and even a high-degree node needs only one row per block.
    """
    parallelism = memberships.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(memberships.count() / ROWS_PER_BLOCK))
    partitioned = memberships.withColumn(
        "block", pmod(F.hash("group"), lit(num_blocks))
    ).repartitionById(num_blocks, "block")
    with _cached(partitioned.sortWithinPartitions("block")) as blocks:
        node_blocks = (
            blocks.select("block", "node").distinct().repartition(num_blocks, "node")
        )
        with _cached(
            node_blocks.groupBy("node").agg(collect_list("block").alias("blocks"))
        ) as routing_table:

            def compute_flows(state: DataFrame) -> DataFrame:
                routed = routing_table.join(state.hint("shuffle_hash"), "node").select(
                    "*", posexplode("blocks")
                )
                state_cols = [
                    when(col("pos") == 0, col(name)).alias(name)
                    for name in ("strength", "previous")
                ]
                messages = routed.select(
                    col("col").alias("block"), "node", "share", *state_cols
                )
                schema = (
                    messages.drop("block").withColumn("received", col("share")).schema
                )
                # The state derives from the same blocks, so re-alias them each iteration to avoid ambiguous columns.
                grouped_blocks = blocks.toDF(*blocks.columns).groupBy("block")
                cogrouped = grouped_blocks.cogroup(
                    messages.repartitionById(num_blocks, "block").groupBy("block")
                )
                return cogrouped.applyInArrow(_sum_block_inflows, schema).repartition(
                    num_blocks, "node"
                )

            yield compute_flows


def _sum_block_inflows(memberships: pa.Table, nodes: pa.Table) -> pa.Table:
    node_indices = pc.index_in(
        memberships["node"], nodes["node"].combine_chunks()
    ).to_numpy()
    group_indices = (
        memberships["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    shares = nodes["share"].fill_null(0).to_numpy()[node_indices]
    weights = (
        memberships["weight"].cast(pa.float64(), safe=False).fill_null(0).to_numpy()
    )
    inflows = weights * (np.bincount(group_indices, shares)[group_indices] - shares)
    columns = {name: nodes[name] for name in ("node", "share", "strength", "previous")}
    columns["share"] = pc.if_else(nodes["strength"].is_valid(), nodes["share"], None)
    return pa.table(
        columns | {"received": np.bincount(node_indices, inflows, len(nodes))}
    )


def _iterate_pagerank(
    compute_flows: _FlowFunction, start: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Iterate ``share`` (score per unit of strength) until convergence and return scores with a mean of 1.

    Uses over-relaxation with the optimal factor for a symmetric graph (second-order Richardson iteration),
    which needs less than a third as many iterations as plain power iteration.
    """
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    next_share = relaxation * col("score") / col("strength") + (1 - relaxation) * col(
        "earlier"
    )
    node_aggs = [
        (1 - damping + damping * F.sum("received")).alias("score"),
        F.max("strength").alias("strength"),
        F.max("share").alias("previous"),
        F.max("previous").alias("earlier"),
    ]
    state = start.withColumn("previous", col("share"))
    error = math.inf
    while error >= tolerance:
        # Estimate the remaining iterations from the known convergence rate.
        remaining_iterations = (
            2 * math.log(error / tolerance) / -math.log(relaxation - 1)
        )
        for _ in range(math.ceil(min(CHECKPOINT_INTERVAL, remaining_iterations + 1))):
            state = (
                compute_flows(state)
                .groupBy("node")
                .agg(*node_aggs)
                .withColumn("share", next_share)
            )
        state = materialize(state)
        error = _relative_error_bound(state, damping)
    return state


def _relative_error_bound(state: DataFrame, damping: float) -> float:
    """Return an upper bound on the relative error of every score, based on the last iteration's residuals.

    If no residual exceeds ``e`` times the teleport probability, no score's relative error exceeds ``e``. The same
    holds for residuals proportional to strength, scaled by the minimum share, because the random walk preserves
    strengths. Each residual is divided by the sum of both terms, so the bound suits low- and high-degree nodes.
    """
    min_share = state.agg(
        greatest(F.min(col("score") / col("strength")), lit(0.0))
    ).scalar()
    residual = F.abs(col("score") - col("previous") * col("strength"))
    ratios = state.select(
        (residual / ((1 - damping) * (1 + min_share * col("strength")))).alias("ratio")
    )
    max_ratio = ratios.agg(F.max("ratio")).first()[0] or 0.0
    return 2 * max_ratio / (1 - max_ratio) if max_ratio < 1 else math.inf


def propagate_means(
    edges: DataFrame, seeds: DataFrame, num_iterations: int
) -> DataFrame:
    """Propagate (node, value) ``seeds`` over distinct (node, item) ``edges`` and return estimates for unseeded nodes.

    Each iteration sets every item to the mean of its nodes' values, then every unseeded node to the mean of its
    items' values. Unreached nodes are omitted from the output.
    """
    edge_values = materialize(salted_join(edges, seeds, ["node"], "left"))
    unseeded_edges = edge_values.where(col("value").isNull()).drop("value")
    # Seed contributions to each item are constant, so iterate only over the edges of unseeded nodes.
    seed_totals = materialize(
        edge_values.groupBy("item")
        .agg(
            F.sum("value").alias("value"),
            count("value").alias("nodes"),
            count("*").alias("links"),
        )
        .where(col("nodes").between(1, col("links") - 1))
        .drop("links")
    )
    node_salting = SaltingPlan.of(unseeded_edges, ["node"])
    item_salting = SaltingPlan.of(unseeded_edges, ["item"])
    estimates = seeds.limit(0)
    for iteration in range(1, num_iterations + 1):
        messages = node_salting.join(unseeded_edges, estimates).select(
            "item", "value", lit(1).alias("nodes")
        )
        item_means = (
            messages.unionByName(seed_totals)
            .groupBy("item")
            .agg((F.sum("value") / F.sum("nodes")).alias("value"))
        )
        estimates = (
            item_salting.join(unseeded_edges, item_means)
            .groupBy("node")
            .agg(avg("value").alias("value"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            estimates = materialize(estimates)
    return estimates
