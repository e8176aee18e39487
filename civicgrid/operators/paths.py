"""Multi-source shortest paths over a directed graph.

Advancing one edge per Spark job would take as many jobs as the longest path has edges. Instead the
edges are sorted by a locality key and partitioned into blocks of bounded size. Each iteration
computes shortest paths within the blocks and exchanges only the costs of boundary nodes. Once those
converge, a final pass emits the costs of all reachable nodes. The result does not depend on the
partitioning; good locality only reduces the number of iterations.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.operators.relational import assign_blocks, with_join_hint, top_n_per_key
from civicgrid.session import register_module_by_value
from civicgrid.sources.store import discard, materialise, materialise_with_metric

register_module_by_value(__name__)

BLOCK_EDGES = 50_000
# Blocks with more sources than this are split across tasks to bound each task's output size.
SOURCES_PER_TASK = 256
# Per-iteration cost updates are compacted once there are more than this many.
MAX_UNMERGED = 12
# Maximum number of active blocks to list in an IN filter, which lets the scan prune all others.
MAX_LISTED_BLOCKS = 1000

# Each task processes its sources in batches that fit a cost matrix of this many cells.
_MAX_COST_MATRIX_CELLS = 4_000_000
_KEY_BYTES = 64
_PATH_COST_SCHEMA = "source bigint, node bigint, cost bigint, found_in bigint"


@dataclass(frozen=True)
class PartitionedGraph:
    """Materialised ``edges`` with their ``block``, and the node-to-block mapping ``gates``."""

    edges: DataFrame
    gates: DataFrame
    has_borders: bool

    def entered_by(self, seeds: DataFrame) -> DataFrame:
        """Return the edges of the seeds' blocks, or all edges if too many blocks are active.

        Boundary nodes are marked by self-loops with a null cost.
        """
        boundary = self.gates.filter("on_border")
        edges = self.edges.union(
            boundary.selectExpr("node src", "node dst", "NULL cost", "block")
        )
        active_blocks = seeds.select("block").distinct().take(MAX_LISTED_BLOCKS + 1)
        if len(active_blocks) > MAX_LISTED_BLOCKS:
            return edges
        return edges.filter(F.col("block").isin([row.block for row in active_blocks]))


def partition_graph(
    edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> PartitionedGraph:
    """Partition a graph into blocks and materialise it for reuse by :func:`shortest_paths`.

    ``edges`` has integer columns ``src``, ``dst`` and ``cost`` (non-negative), and a sort key
    ``place`` that should keep connected edges close together.
    """
    edges = edges.selectExpr("place", "src", "dst", "bigint(cost) AS cost")
    blocks = assign_blocks(edges, edges.columns, block_edges).drop("place")
    endpoints = blocks.selectExpr(
        "block", "explode(array(src, dst)) AS node"
    ).distinct()
    node_blocks = endpoints.withColumn(
        "on_border", F.count("*").over(Window.partitionBy("node")) > 1
    )
    node_blocks, boundary_count = materialise_with_metric(
        node_blocks, F.count_if("on_border")
    )
    return PartitionedGraph(blocks, node_blocks, boundary_count > 0)


def shortest_paths(
    graph: PartitionedGraph,
    sources: DataFrame,
    budget: int | None = None,
    nearest_only: bool = False,
) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to each ``node`` reachable within ``budget``.

    ``sources`` has each ``source`` and its start ``node``. With ``nearest_only``, each node keeps
    only its lowest-cost source, with ties broken by the lowest source ID. Each iteration reads only
    the blocks on the frontier, and shuffles and writes only the costs that it finds.
    """
    keys = ["node"] if nearest_only else ["node", "source"]

    def build_seeds(paths: DataFrame) -> DataFrame:
        source_rank = F.dense_rank().over(Window.partitionBy("block").orderBy("source"))
        batch_id = F.lit(0) if nearest_only else F.ceil(source_rank / SOURCES_PER_TASK)
        return (
            paths.join(graph.gates, "node")
            .filter("block != found_in")
            .withColumn("turn", batch_id)
        )

    def extend_paths(
        seeds: DataFrame, edges: DataFrame, boundary_only: bool
    ) -> DataFrame:
        def solve_block(task_seeds: pa.Table, block: pa.Table) -> pa.Table:
            return _shortest_paths_in_block(
                task_seeds, block, budget, nearest_only, boundary_only
            )

        tasks = seeds.select("block", "turn").distinct().toDF("own_block", "own_turn")
        task_edges = (
            edges.join(tasks, F.expr("block = own_block"))
            .drop("block")
            .groupBy(tasks.columns)
        )
        return (
            seeds.groupBy("block", "turn")
            .cogroup(task_edges)
            .applyInArrow(solve_block, _PATH_COST_SCHEMA)
        )

    def select_min_cost(*dfs: DataFrame) -> DataFrame:
        return top_n_per_key(
            reduce(DataFrame.union, dfs), keys, ["cost", "source", "found_in"], 1
        )

    def union_known_paths(*dfs: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, dfs).withColumn(
            "found_in", F.lit(-1).cast("bigint")
        )

    initial_paths = frontier = select_min_cost(
        sources.selectExpr("source", "node", "0L cost", "-1L found_in")
    )
    updates, has_updates = [], graph.has_borders
    while has_updates:
        seeds = materialise(build_seeds(frontier))
        candidates, candidate_count = materialise_with_metric(
            extend_paths(seeds, graph.entered_by(seeds), True)
        )
        candidate_keys = with_join_hint(
            candidates.select(*keys), candidate_count * _KEY_BYTES
        )
        known_paths = union_known_paths(initial_paths, *updates).join(
            candidate_keys, keys, "left_semi"
        )
        improved = select_min_cost(
            candidates, known_paths.select(candidates.columns)
        ).filter("found_in >= 0")
        frontier, has_updates = materialise_with_metric(improved)
        discard(seeds, candidates)
        if len(updates) > MAX_UNMERGED:
            superseded = updates
            updates = [materialise(select_min_cost(*updates))]
            discard(*superseded)
        updates.append(frontier)

    best_paths = (
        select_min_cost(union_known_paths(initial_paths, *updates))
        if updates
        else initial_paths
    )
    seeds = build_seeds(best_paths)
    edges = graph.entered_by(seeds) if graph.has_borders else graph.edges
    return select_min_cost(best_paths, extend_paths(seeds, edges, False)).select(
        "source", "node", "cost"
    )


def _shortest_paths_in_block(
    seeds: pa.Table,
    block: pa.Table,
    budget: int | None,
    nearest_only: bool,
    boundary_only: bool,
) -> pa.Table:
    """Compute shortest paths from the seeds using only the edges of one block."""
    edges = block.drop_null().sort_by("src")
    src, dst, cost = (edges[name].to_numpy() for name in ("src", "dst", "cost"))
    nodes = np.union1d(src, dst)
    edge_offsets = np.append(np.searchsorted(src, nodes), len(src))
    dst_indices = np.searchsorted(nodes, dst)
    output_mask = np.isin(nodes, block["src"].filter(block["cost"].is_null())) | (
        not boundary_only
    )

    # Encode (cost, source rank) as one integer label, so a single comparison also breaks ties.
    sources, rank = np.unique(seeds["source"].to_numpy(), return_inverse=True)
    seed_labels = seeds["cost"].to_numpy() * len(sources) + rank
    seed_nodes = np.searchsorted(nodes, seeds["node"].to_numpy())
    unreached = (
        np.iinfo(np.int64).max if budget is None else (budget + 1) * len(sources)
    )
    matrix_rows = np.zeros_like(rank) if nearest_only else rank

    results = []
    batch_size = min(
        max(1, _MAX_COST_MATRIX_CELLS // len(nodes)), matrix_rows.max() + 1
    )
    for batch in range(matrix_rows.max() // batch_size + 1):
        in_batch = matrix_rows // batch_size == batch
        labels = np.full(batch_size * len(nodes), unreached)
        indices = matrix_rows[in_batch] % batch_size * len(nodes) + seed_nodes[in_batch]
        _relax_edges(
            labels,
            indices,
            seed_labels[in_batch],
            edge_offsets,
            dst_indices,
            cost * len(sources),
        )
        reached = np.flatnonzero(
            (labels < unreached).reshape(batch_size, -1) & output_mask
        )
        path_cost, source_rank = np.divmod(labels[reached], len(sources))
        found_in = np.full(len(reached), seeds["block"][0].as_py())
        columns = [
            sources[source_rank],
            nodes[reached % len(nodes)],
            path_cost,
            found_in,
        ]
        results.append(pa.table(columns, names=["source", "node", "cost", "found_in"]))
    return pa.concat_tables(results)


def _relax_edges(
    labels: np.ndarray,
    indices: np.ndarray,
    candidates: np.ndarray,
    edge_offsets: np.ndarray,
    dst_indices: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Update ``labels`` in place with any lower candidates, then relax edges until convergence."""
    while len(indices):
        is_lower = candidates < labels[indices]
        np.minimum.at(labels, indices[is_lower], candidates[is_lower])
        improved = np.unique(indices[is_lower])
        node = improved % (len(edge_offsets) - 1)
        degree = edge_offsets[node + 1] - edge_offsets[node]
        edge = np.repeat(edge_offsets[node + 1] - degree.cumsum(), degree) + np.arange(
            degree.sum()
        )
        indices = np.repeat(improved - node, degree) + dst_indices[edge]
        candidates = np.repeat(labels[improved], degree) + weights[edge]
