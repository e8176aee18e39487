import math
import random
from collections import defaultdict

from civicgrid.operators import hotspots, reconcile, summaries
from civicgrid.plans import indexing_sql, reports
from tests.support import (
    assert_rows,
    box,
    data_dir,
    make_dataframe,
    layer,
    ring,
    rows,
    run_sql,
)


def test_dominant_category_breaks_ties_by_sort_order_and_allows_null(spark):
    records = [
        ("a", "y"),
        ("a", "x"),
        ("a", None),
        ("b", None),
        ("b", None),
        ("b", "x"),
        (None, "x"),
    ]
    dominant_df = summaries.find_dominant_category(
        make_dataframe(spark, records, "c string, k string"), "c", "k"
    )
    assert_rows(
        dominant_df, [("a", "x", 1, 3, 2), ("b", None, 2, 3, 1), (None, "x", 1, 1, 2)]
    )


def test_boxplot_stats_use_log_scale(spark):
    durations = [("a", h) for h in (1, 8, 16, 32, 257, 0, -3, None)] + [
        ("b", 0),
        (None, 5),
    ]
    stats_df = summaries.log_boxplot_stats(
        make_dataframe(spark, durations, "k string, h bigint"), "k", "h"
    )
    expected = [
        ("a", 5, 3, 8.0, 16.0, 32.0, 1, 32, 1),
        ("b", 0, 1, None, None, None, None, None, 0),
        (None, 1, 0, 5.0, 5.0, 5.0, 5, 5, 0),
    ]
    assert_rows(stats_df, expected)


def test_rollup_has_grand_total_and_no_spurious_groups(spark):
    df = make_dataframe(spark, [("a", 1), ("a", 11), ("a", None)], "k string, h bigint")
    expected_stats = (3, 2, 6.0, 6.0, 10.0)
    rollup_df = summaries.duration_rollup(df, ["k"], "h")
    assert_rows(rollup_df, [(0, None, *expected_stats), (1, "a", *expected_stats)])
    empty_rollup_df = summaries.duration_rollup(df.limit(0), ["k"], "h")
    assert_rows(empty_rollup_df, [(0, None, 0, 0, None, None, None)])


def test_duplicate_and_vertex_sharing_cells_are_neighbours(spark):
    shapes = [
        [[box(0, 0, 1, 1)]],
        [[box(0, 0, 1, 1)[::-1]]],
        [[box(1, 1, 2, 2)]],
        [],
        [],
    ]
    cells_df = layer(spark, shapes).selectExpr("*", "id + 1 AS n")
    scores_df = hotspots.getis_ord(cells_df, "id", "n").select(
        "id", "neighbours", "local_n", "score"
    )
    adjacent_score = (6 - 3 * 3) / (math.sqrt(2) * math.sqrt(6 / 4))
    isolated_rows = [(3, 0, 4, 1 / math.sqrt(2)), (4, 0, 5, 2 / math.sqrt(2))]
    assert_rows(
        scores_df, [(key, 2, 6, adjacent_score) for key in range(3)] + isolated_rows
    )


def test_high_degree_vertices_are_aggregated_without_pairwise_join(spark, monkeypatch):
    rng, hubs = random.Random(0), [(0, 0), (9, 0)]
    grid_points = [(x, y) for x in range(20) for y in range(1, 11)]
    outlines = [
        rng.sample(hubs, rng.randrange(3)) + rng.sample(grid_points, 3)
        for _ in range(300)
    ]
    outlines += outlines[:5]
    vertex_degrees = []
    sum_touching = hotspots._sum_touching

    def sum_touching_spy(vertices_df, *args):
        vertex_degrees.extend(
            count for _, count in vertices_df.groupBy("corner").count().collect()
        )
        return sum_touching(vertices_df, *args)

    monkeypatch.setattr(hotspots, "_sum_touching", sum_touching_spy)
    cells_df = layer(
        spark, [[[ring(*outline, outline[0])]] for outline in outlines]
    ).selectExpr("*", "id AS n")
    scores_df = hotspots.getis_ord(cells_df, "id", "n").select(
        "id", "neighbours", "local_n"
    )
    neighbourhoods = [
        [n for n, other in enumerate(outlines) if set(outline) & set(other)]
        for outline in outlines
    ]
    assert_rows(
        scores_df, [(n, len(ids) - 1, sum(ids)) for n, ids in enumerate(neighbourhoods)]
    )
    assert max(vertex_degrees) <= hotspots.HUB_OUTLINES


def test_reconciliation_matches_null_with_null_and_nan(spark):
    schema = "k string, v double"
    actual_df = make_dataframe(
        spark, [("a", None), (None, 0.0), ("", 1.0), ("d", 1.0)], schema
    )
    reference_df = make_dataframe(
        spark, [("a", math.nan), (None, -0.0), (None, 1.0)] + [("d", 1.0)] * 2, schema
    )
    assert_rows(reconcile.find_unmatched_rows(actual_df, reference_df), [("", 1.0)])
    mismatched_df = reconcile.compare_row_counts(actual_df, reference_df).filter(
        "left_count != right_count"
    )
    assert_rows(mismatched_df, [("", 1.0, 1, 0), (None, 1.0, 0, 1), ("d", 1.0, 1, 2)])
    assert_rows(
        reconcile.compare_keys(actual_df, reference_df, "k"), [(4, 5, 1, 0, False)]
    )


def test_point_sample_is_stratified_unbiased_and_deterministic(spark, configure):
    ids_by_cell = defaultdict(list)
    for cell, request_id in rows(run_sql(indexing_sql.HEX_POINT_PAIRS, data_dir())):
        ids_by_cell[cell].append(request_id)
    sample = rows(reports.map_point_sample(spark, data_dir()))

    assert len({row[0] for row in sample}) == len(sample)
    for cell, request_ids in ids_by_cell.items():
        weights = [row[-1] for row in sample if row[1] == cell]
        assert len(weights) == min(len(request_ids), 20)
        assert math.isclose(sum(weights), len(request_ids))
    ranks = [
        (ids_by_cell[cell].index(key) + 0.5) / len(ids_by_cell[cell])
        for key, cell, *_ in sample
    ]
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 2 / math.sqrt(len(ranks))

    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert rows(reports.map_point_sample(spark, data_dir())) == sample
