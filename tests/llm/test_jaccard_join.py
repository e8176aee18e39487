import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from civicgrid.llm import jaccard_join, jobs, jobs_sql
from civicgrid.llm.jaccard_join import JaccardJoin, choose_prefix_match_counts
from tests import brute_force
from tests.llm.corpus import generate_words, table, words
from tests.support import assert_matches_sql, assert_rows, data_dir, rows


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def links(sets: dict, threshold: Fraction) -> list[tuple]:
    pairs = itertools.combinations(sorted(key for key in sets if sets[key]), 2)
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [(a, b, float(score)) for a, b, score in scored if score >= threshold]


@pytest.fixture(scope="module")
def tangle() -> list[tuple]:
    """Sample documents from small vocabularies so many pairs score at or near any threshold."""
    rng = random.Random(2)
    vocabularies = [generate_words(seed, 14) for seed in range(4)]
    texts = (
        " ".join(rng.sample(rng.choice(vocabularies), rng.randint(1, 12)))
        for _ in range(250)
    )
    return list(enumerate(texts))


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each ``JaccardJoin._verify`` call."""
    counts, original_verify = [], JaccardJoin._verify

    def verify_spy(join, candidates, sets):
        counts.append(candidates.count())
        return original_verify(join, candidates, sets)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    return counts


def test_groups_match_brute_force_with_multiple_probe_rounds(
    spark, tangle, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_POSTING", 0)
    monkeypatch.setattr(jaccard_join, "SLICE_POSTINGS", 5)
    sets = {doc_id: shingles(text, 1) for doc_id, text in tangle}
    components = brute_force.find_connected_components(
        list(sets), [pair[:2] for pair in links(sets, Fraction(3, 4))]
    )
    actual = JaccardJoin(width=1, home_bytes=2000).groups(table(spark, tangle))
    assert_rows(
        actual, [(doc_id, len(sets[doc_id]), components[doc_id]) for doc_id in sets]
    )


def test_pairs_match_brute_force(spark, tangle):
    first_ids = {shingles(text, 1): doc_id for doc_id, text in reversed(tangle)}
    expected = links(
        {doc_id: shingle_set for shingle_set, doc_id in first_ids.items()},
        Fraction(3, 5),
    )
    assert any(score == 0.6 for *_, score in expected)
    assert_rows(JaccardJoin(0.6, width=1).pairs(table(spark, tangle)), expected)


def test_pairs_sharing_one_rare_shingle_are_pruned_before_verification(spark, verified):
    def make_pairwise_tokens(doc_id: int) -> list[str]:
        return [
            f"w{min(doc_id, other)}-{max(doc_id, other)}"
            for other in range(60)
            if other != doc_id
        ]

    docs = [(n, " ".join(make_pairwise_tokens(n))) for n in range(60)]
    base_words = generate_words(4, 80)
    docs += [(60, " ".join(base_words)), (61, " ".join(base_words[5:]))]
    actual = JaccardJoin(width=1).groups(table(spark, docs)).drop("n_shingles")
    assert_rows(actual, [(n, min(n, 60)) for n in range(62)])
    assert sum(verified) == 1


def test_deduplicates_edge_cases_and_large_cluster_without_comparing_all_pairs(
    spark, verified
):
    base_words = generate_words(1, 300)
    long_doc = generate_words(2, 30_000)
    cluster = [
        (1000 + n, " ".join([*base_words[:n], f"own{n}", *base_words[n + 1 :]]))
        for n in range(300)
    ]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (5, "a\tB "),
        (6, "É"),
        (7, "é"),
        (None, "a b"),
    ]
    edge_cases += [(8, "x"), (8, "x"), (9, "y"), (9, "z")]
    edge_cases += [
        (10, " ".join(long_doc)),
        (11, " ".join(long_doc[5000:])),
        (12, " ".join(long_doc[:15_000])),
    ]

    docs = table(spark, cluster + edge_cases)
    deduped = JaccardJoin().drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [1, 2, 3, 4, 6, 7, None, 8, 9, 9, 10, 12, 1000]
    assert_rows(deduped.select("doc_id"), [(doc_id,) for doc_id in expected])
    assert sum(verified) < 10 * len(cluster)


def test_groups_include_null_blank_and_duplicate_rows(spark):
    docs = [
        (1, None),
        (2, " "),
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
        (None, "a b"),
        (None, None),
    ]
    expected = [(1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 1, 3), (4, 1, 3)]
    expected += [(None, 1, None), (None, 0, None)]
    assert_rows(JaccardJoin().groups(table(spark, docs)), expected)


def test_prefix_extends_only_over_rare_shingles():
    doc_freqs = np.concatenate(
        [[2] * n_rare + [10_000] * (400 - n_rare) for n_rare in (400, 104, 101, 90)]
    )
    offsets = np.arange(4) * 400
    assert choose_prefix_match_counts(
        doc_freqs, offsets, offsets + 400, np.full(4, 300), 8
    ).tolist() == [8, 4, 1, 1]


def test_empty_input_returns_no_groups(spark):
    assert rows(JaccardJoin().groups(table(spark, []))) == []


def test_job_matches_reference_sql(spark):
    sf_dir = data_dir("sf0.001")
    groups = jobs.near_duplicate_groups(spark, sf_dir)
    assert_matches_sql(groups, jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, sf_dir)
