"""Connected components of an undirected graph, by iterative contraction.

Each pass sorts the edges by a locality key, splits them into blocks of bounded size and contracts
each component within a block to one root. Nodes that occur in several blocks connect their roots,
and those edges form a much smaller graph for the next pass. The number of passes is logarithmic in
the size of the graph, regardless of its diameter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.operators.paths import BLOCK_EDGES
from civicgrid.operators.relational import null_safe_join
from civicgrid.session import register_module_by_value
from civicgrid.sources.store import discard, materialise, materialise_with_metric

register_module_by_value(__name__)


def with_connected_component(
    nodes: DataFrame, key: str, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Add ``component``: the key of the representative node of each node's connected component.

    ``edges`` has ``src`` and ``dst``, of the same type as ``key``, and a bigint locality key
    ``place`` that tends to sort connected edges close together.
    """
    node_type = nodes.schema[key].dataType.simpleString()
    star_schema = f"node {node_type}, root {node_type}, place bigint"

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_contract_block, _blocks(batches, block_edges))

    def contract_to_stars(level_edges: DataFrame) -> DataFrame:
        # Choose roots by hash. By id, a sequentially numbered path would shrink one node per pass.
        ranked = level_edges.selectExpr(
            "*", "xxhash64(src) AS src_rank", "xxhash64(dst) AS dst_rank"
        )
        return materialise(ranked.mapInArrow(contract_blocks, star_schema))

    levels = []
    level_edges, num_edges = materialise_with_metric(
        edges.filter("src != dst").select("place", "src", "dst")
    )
    while num_edges > block_edges:
        sort_keys = level_edges.columns
        stars = contract_to_stars(
            level_edges.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        )
        discard(level_edges)
        parents = stars.groupBy("node").agg(
            F.min_by("root", F.xxhash64("root")).alias("parent")
        )
        levels.append(parents)
        cross_block_edges = null_safe_join(stars, parents, ["node"], "inner").filter(
            "root != parent"
        )
        level_edges, num_edges = materialise_with_metric(
            cross_block_edges.groupBy(
                F.col("root").alias("src"), F.col("parent").alias("dst")
            )
            .agg(F.min("place").alias("place"))
            .select("place", "src", "dst")
        )

    roots = contract_to_stars(level_edges.coalesce(1)).selectExpr(
        "node", "root AS parent"
    )
    discard(level_edges)
    for level in reversed(levels):
        roots = _replace_with_parents(level, "parent", roots)
    return _replace_with_parents(
        nodes.withColumn("component", F.col(key)), "component", roots
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return, for each node in ``[0, num_nodes)``, the lowest node index in its component."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = null_safe_join(df, parents.toDF(column, "_parent"), [column])
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_parent")


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rechunk a task's batches into blocks of ``size`` rows; the last may be shorter."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) >= size:
            yield pending.slice(0, size)
            pending = pending.slice(size)
    if pending:
        yield pending


def _contract_block(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node of its connected component within the block."""
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), np.int64)
    rank[codes] = np.concatenate([edges["src_rank"], edges["dst_rank"]])
    order = np.argsort(rank, kind="stable")
    src, dst = np.argsort(order)[codes].reshape(2, -1)
    root = find_component_roots(src, dst, len(order))

    nodes = endpoints.dictionary.take(order)
    locality_key = pa.repeat(edges["place"][0], len(nodes))
    return pa.record_batch(
        [nodes, nodes.take(root), locality_key], names=["node", "root", "place"]
    )
