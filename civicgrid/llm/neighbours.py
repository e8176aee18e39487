"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so duplicate or similar vectors do not
cause skew. The index is a table with one row per shard that can be persisted and reused. Queries
are replicated to every shard in bounded blocks, and each shard's top candidates are scored exactly
and merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civicgrid.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    enumerate_lists,
    lengths_to_offsets,
    find_run_offsets,
    flatten_array_columns,
)
from civicgrid.llm.hnsw import BATCH_SIZE, NO_NODE, HnswGraph
from civicgrid.llm.partitioning import group_by_partition
from civicgrid.llm.vectors import (
    cosine_similarity,
    to_unit_vectors,
    is_valid_vector,
    to_scaled_matrix,
)
from civicgrid.operators.relational import top_n_per_key
from civicgrid.session import register_module_by_value
from civicgrid.sources.store import materialise

register_module_by_value(__name__)

_SEARCH_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Build an HNSW index on ``vec_id`` and ``embedding``, in shards of about ``shard_rows`` rows.

    Each index row stores a shard's distinct ``vectors``, their ``ids`` (sliced by ``id_offsets``),
    and the graph's ``layer_sizes`` and flattened ``neighbours``. ``degree`` is the number of edges
    per node, and ``beam`` is the beam width used during construction.

    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite value.
    Duplicate ids keep the vector that sorts first. Other columns are ignored.
    """
    deduplicated = _deduplicate_by_id(vectors)
    n_shards = vectors.count() // shard_rows + 1
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    schema = (
        f"shard int, dims int, degree int, vectors {dict(deduplicated.dtypes)['embedding']},"
        " ids array<bigint>, id_offsets array<bigint>, layer_sizes array<bigint>,"
        " neighbours array<int>"
    )
    by_shard = group_by_partition(
        deduplicated.withColumn("shard", shard_id), "shard", n_shards, "dims"
    )
    index = by_shard.applyInArrow(
        lambda shard: _build_shard(shard, degree, beam), schema
    )
    return materialise(index, LARGE_ROW_PARQUET_OPTIONS)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam: int = 160,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``, the exact cosine
    similarity in double precision. Ties go to the smaller id. Self-matches are excluded, and only
    vectors of the same dimension are compared; with fewer than ``k`` candidates, all are returned.
    Invalid rows and duplicate ids are handled as in :func:`build_index`. The result is empty if
    either input is empty. A wider ``beam`` improves recall.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = queries.count() // block_rows + 1
    partition_expr = f"int(shard * {n_blocks} + block) AS visit"
    index_side = index.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
    query_side = _deduplicate_by_id(queries).selectExpr(
        "*",
        f"pmod(xxhash64(vec_id), {n_blocks}) AS block",
        f"explode(sequence(0, {n_shards - 1})) AS shard",
    )
    index_side, query_side = (
        group_by_partition(
            side.selectExpr("*", partition_expr).drop("block"),
            "visit",
            n_shards * n_blocks,
            "dims",
        )
        for side in (index_side, query_side)
    )
    candidates = index_side.cogroup(query_side).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, max(beam, k + 1)),
        from_arrow_schema(_SEARCH_RESULT_SCHEMA),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window)).where(
        f"rank <= {k}"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding").where(
        is_valid_vector()
    )
    return top_n_per_key(valid_vectors, ["vec_id"], ["embedding"], 1).withColumn(
        "dims", F.size("embedding")
    )


def _build_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    unique_vectors, node_ids = np.unique(
        to_scaled_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[permutation]
    node_ids = np.argsort(permutation)[node_ids]
    ids = rows["vec_id"].to_numpy()
    graph = HnswGraph.build(to_unit_vectors(unique_vectors), degree, beam)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "dims": rows["dims"][:1],
            "degree": [np.int32(degree)],
            "vectors": [unique_vectors.ravel()],
            "ids": [ids[np.lexsort((ids, node_ids))]],
            "id_offsets": [lengths_to_offsets(np.bincount(node_ids))],
            "layer_sizes": [graph.layer_sizes],
            "neighbours": [graph.neighbours],
        }
    )


def _search_shard(shard: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(shard):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    vectors, ids, id_offsets, layer_sizes, neighbours = flatten_array_columns(
        shard, "vectors", "ids", "id_offsets", "layer_sizes", "neighbours"
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = HnswGraph(
        to_unit_vectors(vectors),
        shard["degree"][0].as_py(),
        layer_sizes.tolist(),
        neighbours,
    )

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        query_vectors = to_scaled_matrix(batch["embedding"])
        query_ids = batch["vec_id"].to_numpy()
        nodes = graph.search(to_unit_vectors(query_vectors), beam)
        score_matrix = np.column_stack(
            [cosine_similarity(query_vectors, vectors[column]) for column in nodes.T]
        )
        query_idx, column_idx = (nodes != NO_NODE).nonzero()
        node_ids = nodes[query_idx, column_idx]
        scores = score_matrix[query_idx, column_idx]
        # Only the first k ids per vector can reach the top k; take one extra in case of a self-match.
        candidate_idx, positions = enumerate_lists(
            np.minimum(np.diff(id_offsets)[node_ids], k + 1)
        )
        hits = [
            query_ids[query_idx[candidate_idx]],
            ids[id_offsets[node_ids[candidate_idx]] + positions],
            scores[candidate_idx],
        ]
        return _top_k_per_query(pa.record_batch(hits, _SEARCH_RESULT_SCHEMA), k)

    batches = filter(len, queries.to_batches(max_chunksize=BATCH_SIZE))
    return pa.Table.from_batches(map(search_batch, batches), _SEARCH_RESULT_SCHEMA)


def _top_k_per_query(hits: pa.RecordBatch, k: int) -> pa.RecordBatch:
    candidates = hits.filter(pc.not_equal(hits["query_id"], hits["vec_id"]))
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    candidates = candidates.sort_by(sort_keys)
    _, rank = enumerate_lists(
        np.diff(find_run_offsets(candidates["query_id"].to_numpy()))
    )
    return candidates.filter(rank < k)
