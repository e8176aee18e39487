import numpy as np
import pytest

from civicgrid.llm import jobs
from civicgrid.llm.hnsw import NO_NODE, HnswGraph
from civicgrid.llm.neighbours import build_index, search_index
from civicgrid.llm.vectors import to_unit_vectors
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    cosine_similarity_matrix,
    table,
)
from tests.support import assert_rows, data_dir, records, rows


@pytest.mark.parametrize("spread", [10, 0.05], ids=["scattered", "tight clusters"])
def test_hnsw_recall_is_at_least_90_percent(spread):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(8, 48))[rng.integers(8, size=3100)]
    points = to_unit_vectors(points + spread * rng.normal(size=points.shape))
    queries = points[:100]
    indexed_points = points[100:]
    graph = HnswGraph.build(indexed_points, degree=16, beam=64)

    exact_ids = np.argsort(-queries @ indexed_points.T, axis=1)[:, :5]
    approx_ids = graph.search(queries, beam=100)[:, :5]
    assert (
        np.mean([len(set(a) & set(b)) / 5 for a, b in zip(exact_ids, approx_ids)])
        >= 0.9
    )
    assert graph.layer_sizes == [3000, 187, 11]
    for node, adjacency in enumerate(graph.layer(0)):
        neighbours = adjacency[adjacency != NO_NODE].tolist()
        assert node not in neighbours and len(set(neighbours)) == len(neighbours) > 0


def test_sharded_search_meets_recall_target_with_exact_scores(spark):
    embeddings = sorted(records("embeddings"), key=lambda row: row["vec_id"])
    similarities = cosine_similarity_matrix([row["embedding"] for row in embeddings])
    np.fill_diagonal(similarities, -2)
    vectors_df = jobs.read_corpus_table(spark, data_dir(), "embeddings")
    index_df = build_index(vectors_df, shard_rows=200)
    results = rows(
        search_index(
            index_df, vectors_df.filter("vec_id % 5 = 0"), beam=32, block_rows=40
        )
    )

    assert index_df.count() == 3 and len(results) == len(embeddings)
    assert all(
        score == pytest.approx(similarities[q, v], abs=1e-12)
        for q, _, v, score in results
    )
    assert (
        np.mean(
            [np.argsort(-similarities[q])[rank - 1] == v for q, rank, v, _ in results]
        )
        >= 0.9
    )


def test_handles_ties_duplicates_few_candidates_and_invalid_vectors(spark):
    data = [(n, [3.0, 4.0], None) for n in range(100, 400)]
    data += [(1, [0.0, 1e30], 0), (1, [0.0, 1e30], 0), (None, [0.0, 1.0], 0)]
    data += [(2, [1.0, 0.0, 0.0], 0), (3, [-1.0, 0.0, 0.0], 0), (4, [5.0], 0)]
    data += [(10 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)]
    vectors_df = table(spark, data, VECTOR_SCHEMA)
    result_df = search_index(
        build_index(vectors_df, shard_rows=200), vectors_df.filter("vec_id <= 100"), k=2
    )
    expected = [
        (1, 1, 100, 0.8),
        (1, 2, 101, 0.8),
        (100, 1, 101, 1.0),
        (100, 2, 102, 1.0),
    ]
    assert_rows(result_df, [*expected, (2, 1, 3, -1.0), (3, 1, 2, -1.0)])


def test_handles_empty_input(spark):
    vectors_df = table(spark, [], VECTOR_SCHEMA)
    assert rows(search_index(build_index(vectors_df), vectors_df)) == []
