import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from civicgrid.llm.packing import assemble_sequences, pack_documents
from civicgrid.llm.packing_plan import (
    pack_best_fit,
    build_knapsack_table,
    plan_sequences,
    solve_relaxation,
)
from tests.llm.corpus import checksum, pack_token_ids, generate_words, table, token_ids
from tests.support import assert_rows, sort_rows, rows


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 10) | st.integers(1, 10**10)))
def test_plan_assigns_each_chunk_once_within_capacity(histogram):
    assigned_counts = Counter()
    for configuration, count in plan_sequences(histogram, 24).items():
        assert sum(length * n_chunks for length, n_chunks in configuration) <= 24
        assigned_counts.update(
            {length: n_chunks * count for length, n_chunks in configuration}
        )
    assert assigned_counts == histogram


def test_knapsack_table_matches_brute_force():
    lengths = np.array([3, 5, 7])
    prices = np.array([0.2, 0.36, 0.49])
    choices = np.array(list(itertools.product(range(8), repeat=3)))
    expected = [
        (choices @ prices)[choices @ lengths <= capacity].max()
        for capacity in range(21)
    ]
    assert np.allclose(build_knapsack_table(lengths, prices, 20), expected)


def test_lp_relaxation_solves_best_fit_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert pack_best_fit(Counter(), histogram, 100).total() == 11_000
    assert abs(sum(solve_relaxation(histogram, 100).values()) - 9000) < 10
    assert plan_sequences(histogram, 100).total() <= 9005


def test_packing_is_near_optimal_for_typical_lengths():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(5, 1)) % 512 + 1 for _ in range(20_000)]
    assert plan_sequences(Counter(lengths), 512).total() <= sum(lengths) / 512 * 1.001


def test_splits_only_oversized_documents_and_packs_contiguously(spark):
    docs = [(n, " ".join(generate_words(n, n))) for n in range(40)] + [
        (50, " ".join(generate_words(0, 20_000)))
    ]
    docs += [
        (None, "no id"),
        (51, None),
        (52, " a" * 63),
        (53, " a" * 64),
        *[(54, "again")] * 30,
    ]
    expected = []
    for doc_id, text in docs:
        ids = token_ids(text)
        for chunk_index, (a, b) in enumerate(
            itertools.pairwise([0, *range(len(ids), 0, -64)[::-1]])
        ):
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    a,
                    b - a,
                    checksum(ids[a:b]),
                    pack_token_ids(ids[a:b]),
                )
            )

    packed_df = pack_documents(table(spark, docs), capacity=64, with_ids=True)
    chunks = rows(packed_df)
    assert sort_rows(chunk[:6] for chunk in chunks) == sort_rows(expected)
    sequences = defaultdict(bytes)
    for *_, token_bytes, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-2:]
    ):
        assert 4 * offset == len(sequences[sequence_id]) <= 4 * 64 - len(token_bytes)
        sequences[sequence_id] += token_bytes
    assert len(sequences) <= sum(chunk[3] for chunk in chunks) / 64 + 2
    assert_rows(assemble_sequences(packed_df).drop("lengths"), sequences.items())


def test_handles_empty_input(spark):
    assert rows(pack_documents(table(spark, []))) == []
