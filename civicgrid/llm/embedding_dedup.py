"""Near-duplicate embedding detection using sorted LSH passes (Charikar, STOC 2002).

Each pass hashes every vector to a key of random-hyperplane bits, sorts by that key and compares
each vector with a bounded window of neighbours. If a bucket (vectors sharing a key prefix) exceeds
the window, the whole bucket is compared in bounded tiles, so large clusters of near-duplicates lose
no links. A pair is therefore compared whenever it shares a prefix in any pass, and the number of
passes is chosen to meet the target miss rate at any dataset size.

Pairs are never emitted from a tile. Each vector carries its ranks for all passes, so a tile can
skip verified pairs already counted by an earlier pass. It emits only counts and a spanning forest.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.batches import to_list_array, flatten_array_columns
from civicgrid.llm.partitioning import group_by_partition, with_rank
from civicgrid.llm.vectors import is_valid_vector, to_scaled_matrix, l2_norms
from civicgrid.operators.components import (
    find_component_roots,
    with_connected_component,
)
from civicgrid.operators.relational import null_safe_join
from civicgrid.session import register_module_by_value
from civicgrid.sources.store import (
    materialise,
    materialise_with_metric,
    temporary_stages,
)

register_module_by_value(__name__)

KEY_BITS = 63

_DIAGONAL_STRIDE = 7919


@dataclass(frozen=True)
class EmbeddingDedup:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Similarity is computed in double precision. ``miss_rate`` bounds the probability of missing a
    pair exactly at the threshold; more similar pairs are missed far less often. ``window`` is the
    number of neighbours compared on each side, and a task compares at most two blocks of
    ``block_rows`` vectors at a time.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-4
    window: int = 64
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "The threshold and the miss rate must lie between 0 and 1."
            )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Assign each row of ``vec_id``, ``label`` and ``embedding`` to a near-duplicate group.

        Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
        (the minimum id in the connected component) and ``kept`` (whether the row has that id).
        Identical vectors, including duplicate rows, link to each other. A row has no links and is
        kept if its id or label is null, or its vector is null, zero or contains a null or
        non-finite value. Vectors of different dimensions never link. Other columns are ignored,
        and empty input returns an empty result.
        """
        df = vectors.select(F.col("vec_id").cast("bigint"), "label", "embedding")
        is_valid = is_valid_vector() & F.col("label").isNotNull()
        key_cols = ["label", "embedding"]
        with temporary_stages(vectors.sparkSession) as persist_result:
            nodes, n_nodes = materialise_with_metric(
                df.filter(is_valid)
                .groupBy(*key_cols)
                .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                .selectExpr(
                    "*",
                    "size(embedding) AS dims",
                    "monotonically_increasing_id() AS node",
                )
            )
            linked_df = null_safe_join(
                df.filter(is_valid), self._link(nodes, n_nodes), key_cols
            )
            invalid_df = df.filter(~is_valid).selectExpr(
                "*", "0L AS n_links", "vec_id AS component_id"
            )
            columns = [
                "vec_id",
                "n_links",
                "component_id",
                "vec_id <=> component_id AS kept",
            ]
            return persist_result(
                linked_df.unionByName(invalid_df).selectExpr(*columns)
            )

    def schedule(self, n_vectors: int) -> tuple[int, int]:
        """Return a prefix length that limits random collisions, and the pass count it requires."""
        bits = min(
            max(math.ceil(math.log2(4 * max(n_vectors, 1) / self.window)), 4), KEY_BITS
        )
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** bits
        return bits, math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))

    def _link(self, nodes: DataFrame, n_nodes: int) -> DataFrame:
        """Return ``n_links`` and ``component_id`` for each distinct ``label`` and ``embedding``."""
        threshold = self.threshold
        block_rows = self.block_rows
        tiles = self._tiles(nodes, self._places(nodes, n_nodes))
        # Number tiles along their diagonals to spread each kind of tile evenly across tasks.
        n_blocks = n_nodes // block_rows + 1
        n_parts = n_blocks * self.schedule(n_nodes)[1]
        part_id = f"int((pass * {n_blocks} + low + (high - low) * {_DIAGONAL_STRIDE}) % {n_parts})"
        keyed = tiles.withColumn("part", F.expr(part_id))
        matches = materialise(
            group_by_partition(
                keyed, "part", n_parts, "pass", "low", "high", "dims"
            ).applyInArrow(
                lambda tile: _compare_tile(tile, threshold, block_rows),
                "node bigint, root bigint, links bigint",
            )
        )
        edges = matches.selectExpr(
            "root AS place", "node AS src", "root AS dst"
        ).distinct()
        counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        members = materialise(
            with_connected_component(
                null_safe_join(nodes, counts, ["node"]), "node", edges
            )
        )
        component_ids = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        return null_safe_join(members, component_ids, ["component"]).selectExpr(
            "label",
            "embedding",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "component_id",
        )

    def _places(self, nodes: DataFrame, n_nodes: int) -> DataFrame:
        """Return each node's ``rank`` and candidate rank range (``first``, ``last``) per pass."""
        (prefix_bits, n_passes), seed = self.schedule(n_nodes), self.seed

        @F.arrow_udf("array<bigint>")
        def lsh_udf(embeddings: pa.Array) -> pa.Array:
            return _compute_lsh_keys(embeddings, n_passes, seed)

        group_cols = ["label", "dims"]
        hashed = materialise(
            nodes.withColumn("keys", lsh_udf("embedding")).drop("embedding", "copies")
        )
        per_pass = hashed.selectExpr("*", "posexplode(keys) AS (pass, key)").drop(
            "keys"
        )
        ranked = with_rank(
            per_pass, ["pass", *group_cols, "key", "first_id"]
        ).withColumns(
            {
                "rank": F.col("rank") % max(n_nodes, 1),
                "prefix": F.shiftright("key", KEY_BITS - prefix_bits),
            }
        )
        bucket_cols = ["pass", *group_cols, "prefix"]
        buckets = ranked.groupBy(*bucket_cols).agg(
            F.min("rank").alias("first"), F.max("rank").alias("last")
        )
        large_buckets = materialise(buckets.filter(f"last - first > {self.window}"))
        return null_safe_join(ranked, large_buckets, bucket_cols).selectExpr(
            "node",
            "pass",
            "rank",
            f"greatest(least(first, rank - {self.window}), 0) AS first",
            f"least(greatest(last, rank + {self.window}), {n_nodes - 1}) AS last",
        )

    def _tiles(self, nodes: DataFrame, rank_ranges: DataFrame) -> DataFrame:
        """Replicate each node to every tile (block pair ``low``, ``high``) that needs it."""
        size = self.block_rows
        sorted_ranges = F.sort_array(
            F.collect_list(F.struct("pass", "rank", "first", "last"))
        )
        ranked = nodes.join(
            rank_ranges.groupBy("node").agg(sorted_ranges.alias("places")), "node"
        )
        return (
            ranked.selectExpr(
                "*", "places.rank AS ranks", "places.last AS lasts", "inline(places)"
            )
            .selectExpr(
                "*", f"explode(sequence(first div {size}, last div {size})) AS other"
            )
            .selectExpr(
                *(
                    "pass",
                    "dims",
                    "node",
                    "label",
                    "embedding",
                    "copies",
                    "rank",
                    "ranks",
                    "lasts",
                ),
                f"least(other, rank div {size}) AS low",
                f"greatest(other, rank div {size}) AS high",
            )
        )


def _compute_lsh_keys(embeddings: pa.Array, n_passes: int, seed: int) -> pa.ListArray:
    keys = np.zeros((len(embeddings), n_passes), np.int64)
    lengths = pc.list_value_length(embeddings).to_numpy()
    for dims in np.unique(lengths):
        vectors = to_scaled_matrix(embeddings.filter(lengths == dims)).astype(
            np.float64
        )
        for pass_idx in range(n_passes):
            planes = np.random.default_rng([seed, pass_idx]).standard_normal(
                (dims, KEY_BITS)
            )
            keys[lengths == dims, pass_idx] = (vectors @ planes > 0) @ (
                1 << np.arange(KEY_BITS)
            )
    return to_list_array(np.arange(len(keys) + 1) * n_passes, keys.ravel())


def _compare_tile(tile: pa.Table, threshold: float, block_rows: int) -> pa.Table:
    """Find the matches in a tile that no earlier pass has counted.

    Returns each matched node with its local component root and its number of newly linked rows.
    """
    tile = tile.sort_by("rank")
    current_pass, low, high = (
        tile[name][0].as_py() for name in ("pass", "low", "high")
    )
    ranks, lasts = (
        flat.reshape(len(tile), -1).T
        for flat in flatten_array_columns(tile, "ranks", "lasts")
    )
    vectors = to_scaled_matrix(tile["embedding"]).astype(np.float64)
    norms = l2_norms(vectors)

    left, right = (
        np.flatnonzero(ranks[current_pass] // block_rows == b) for b in (low, high)
    )
    is_similar = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    row, column = is_similar.nonzero()
    a, b = left[row], right[column]
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    mask = (a < b) & (labels[a] == labels[b])
    for pass_idx in range(current_pass + 1):
        a, b = a[mask], b[mask]
        rank, last = ranks[pass_idx], lasts[pass_idx]
        mask = ((rank[b] <= last[a]) & (rank[a] <= last[b])) == (
            pass_idx == current_pass
        )
    a, b = a[mask], b[mask]

    node = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    root = node[find_component_roots(a, b, len(tile))]
    return pa.table(
        {"node": node, "root": root, "links": links.astype(np.int64)}
    ).filter(links > 0)
