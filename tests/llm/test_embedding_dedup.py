import math

import numpy as np
import pytest

from civicgrid.llm.embedding_dedup import EmbeddingDedup
from tests import brute_force
from tests.llm.corpus import (
    INVALID_VECTORS,
    VECTOR_SCHEMA,
    cosine_similarity_matrix,
    table,
)
from tests.support import assert_rows, rows


def test_groups_match_brute_force_for_cluster_much_larger_than_window(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(200, 16))
    cluster = base_vectors[0] + 0.13 * rng.normal(size=(250, 16))
    near_duplicates = base_vectors[:80] + 0.18 * rng.normal(size=(80, 16))
    vectors = np.vstack(
        [base_vectors, cluster, near_duplicates, cluster[:20], 3 * near_duplicates[:5]]
    ).tolist()
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    components = brute_force.find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in components
    ]
    valid_rows = list(zip(range(len(vectors)), vectors, labels.tolist()))

    edge_cases = [(1000 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)]
    edge_cases += [
        (2000, vectors[0], None),
        (2001, vectors[0], None),
        (None, vectors[0], 0),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in edge_cases]
    at_threshold = [
        (3000, [49.0, 7.0, 7.0, 1.0], 0),
        *[(3001, [1.0, 0.0, 0.0, 0.0], 0)] * 2,
    ]
    expected += [(3000, 2, 3000, True), *[(3001, 2, 3000, False)] * 2]

    dedup = EmbeddingDedup(miss_rate=1e-7, window=4, block_rows=128)
    assert adjacency.sum(axis=1).max() > 100
    assert_rows(
        dedup.groups(
            table(spark, valid_rows + edge_cases + at_threshold, VECTOR_SCHEMA)
        ),
        expected,
    )


@pytest.mark.parametrize("n_vectors", [0, 10**3, 10**6, 10**10])
def test_schedule_meets_target_miss_rate_at_any_scale(n_vectors):
    bits, passes = EmbeddingDedup().schedule(n_vectors)
    assert n_vectors / 2**bits < EmbeddingDedup.window
    assert (1 - (1 - math.acos(0.98) / math.pi) ** bits) ** passes <= 1e-4


def test_empty_input_returns_no_groups(spark):
    assert rows(EmbeddingDedup().groups(table(spark, [], VECTOR_SCHEMA))) == []
