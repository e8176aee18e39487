import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicgrid.llm import partitioning
from civicgrid.llm.mixing import SourceMix
from tests.llm.corpus import table, words
from tests.support import assert_rows, rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def redistribute_targets(sizes: dict, weights: dict, budget: float) -> dict:
    shares = {s: budget * weights[s] / sum(weights[s] for s in sizes) for s in sizes}
    capped = {
        source: 2 * size for source, size in sizes.items() if shares[source] > 2 * size
    }
    if not capped:
        return shares
    uncapped_sizes = {
        source: size for source, size in sizes.items() if source not in capped
    }
    return capped | redistribute_targets(
        uncapped_sizes, weights, budget - sum(capped.values())
    )


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(3)
    counts = {"hot": 900, "Z": 20, "a": 150, "é": 400, "b": 300, None: 250}
    documents = [
        (" w" * rng.randrange(60), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    documents += [(None, "silent"), ("", "silent"), ("w\n" * 20_000, "b")]
    return [(n, *doc) for n, doc in enumerate(documents)] + [
        (None, "no id", "a"),
        (7, "x y", "hot"),
    ] * 3


def test_plan_meets_source_targets_and_output_matches_plan(spark, docs, monkeypatch):
    monkeypatch.setattr(partitioning, "BLOCK_ROWS", 64)
    mix = SourceMix((5, 2, 1), budget=1.5)
    docs_df = table(spark, docs, DOCUMENT_SCHEMA)
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(words(text))
    weights = dict(zip(["Z", "a", "b", "hot", "silent", "é", None], (5, 2, 1) * 3))
    targets = redistribute_targets(sizes, weights, 1.5 * sizes.total())
    assert any(0 < targets[source] < 2 * sizes[source] for source in sizes)

    plan = mix.plan(docs_df).collect()
    assert len(plan) == len(docs)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
        assert all(
            abs(row.copies - target / max(sizes[source], 1)) < 1 for row in source_rows
        )

    mixed_df = mix.apply(docs_df.repartition(3))
    assert mixed_df.columns == docs_df.columns
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_rows(mixed_df.select("doc_id", "source"), expected)


def test_named_weights_exclude_unlisted_sources(spark):
    docs = [(n, "one two", "abc"[n % 3]) for n in range(120)]
    plan_df = SourceMix({"a": 3, "b": 1}, budget=0.5).plan(
        table(spark, docs, DOCUMENT_SCHEMA)
    )
    assert_rows(
        plan_df.groupBy("source").sum("taken"), [("a", 90), ("b", 30), ("c", 0)]
    )


def test_prefix_sums_span_blocks_and_reset_per_key(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "BLOCK_ROWS", 4)
    numbers_df = spark.range(50).selectExpr("id", "nullif(id % 3, 0) AS key")
    result_df = partitioning.with_prefix_sums(
        numbers_df, ["key"], ["id"], before=F.col("id")
    )
    assert_rows(
        result_df.drop("key"), [(n, sum(range(n % 3, n, 3))) for n in range(50)]
    )


def test_handles_empty_input(spark):
    assert rows(SourceMix((1,)).apply(table(spark, [], DOCUMENT_SCHEMA))) == []
