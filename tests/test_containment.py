import math
from collections import Counter

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicgrid.operators.containment import CellIndex, EdgeIndex, index_polygons
from tests.brute_force import contains
from tests.support import assert_rows, box, make_dataframe, layer, ring

POINT_SCHEMA = "n int, longitude double, latitude double"

# Half-unit spacing puts points on vertices, on edges and at the same y as vertices. Invalid points never match.
GRID_POINTS = [(x / 2, y / 2) for x in range(-2, 19) for y in range(-2, 19)]
INVALID_POINTS = [
    (None, None),
    (1.5, None),
    (math.nan, 1.5),
    (1.5, math.inf),
    (1e300, -1e300),
]


def make_hexagon(column: int, row: int) -> list[dict]:
    x, y = 3 * column, 4 * row + 2 * (column % 2)
    offsets = ((2, 0), (1, 2), (-1, 2), (-2, 0), (-1, -2), (1, -2), (2, 0))
    return ring(*((x + dx, y + dy) for dx, dy in offsets[:: -1 if row else 1]))


def check_against_brute_force(spark, shapes, points=GRID_POINTS):
    points = [*points, *points[:30]]
    points_df = make_dataframe(
        spark, [(n, *p) for n, p in enumerate(points + INVALID_POINTS)], POINT_SCHEMA
    )
    containing_keys = [
        [key for key, shape in enumerate(shapes) if contains(shape, p)] for p in points
    ]
    containing_keys += [[]] * len(INVALID_POINTS)
    index = index_polygons(layer(spark, shapes), "id")
    expected_pairs = [
        (n, key) for n, keys in enumerate(containing_keys) for key in keys
    ]
    assert_rows(index.pairs(points_df).select("n", "id"), expected_pairs)
    expected_min_keys = [
        (n, min(keys, default=None)) for n, keys in enumerate(containing_keys)
    ]
    assert_rows(index.locate(points_df).select("n", "id"), expected_min_keys)
    counts_df = index.count_inside(points_df, {"points": F.lit(True)})
    assert_rows(
        counts_df.select("id", "points"),
        Counter(key for _, key in expected_pairs).items(),
    )
    return index


CELL_LAYERS = {
    "hexagons": [
        [[make_hexagon(column, row)]] for column in range(3) for row in range(2)
    ],
    "squares and triangles": [
        [[box(0, 0, 3, 3)]],
        [[ring((3, 0), (6, 0), (3, 3))]],
        [[ring((6, 0), (3, 3), (6, 3))]],
        None,
    ],
}

OTHER_LAYERS = {
    "overlapping cells": [[[box(2, 2, 6, 6)]], [[box(0, 0, 4, 4)]]],
    "stacked copies": [[[make_hexagon(1, 1)]]] * 40,
    "one cell inside another, on a shared edge": [
        [[box(0, 0, 4, 4)]],
        [[box(0, 0, 4, 3)]],
    ],
    "ring that goes twice around": [[[ring(*[(0, 0), (6, 0), (0, 6)] * 2)]]],
    "five-pointed star": [[[ring((4, 8), (1, 0), (8, 5), (0, 5), (7, 0))]]],
    "holes, exclaves and damage": [
        [[box(0, 0, 6, 6), box(2, 2, 4, 4)], [box(7, 7, 8, 8)]],
        [[ring((0, 0), (8, 8), (8, 0), (0, 8))]],
        [
            [
                ring(
                    (1, 1),
                    (None, 3),
                    (7, 1),
                    (7, 1),
                    (4, 3),
                    (math.nan, 0),
                    (7, 7),
                    (1, 7),
                )
            ]
        ],
        [[box(0, 0, 8, 8), ring((3, 3), (3, 3))]],
        [[ring((0, 0), (5, 5))]],
        [[[]]],
        [],
        None,
    ],
    "very different sizes": [
        [[box(0.999, 0.999, 1.001, 1.001)]],
        [[box(0, 0, 2, 2)]],
        [[box(3, 3, 5, 5)]],
        [[box(-9000, 4, 9000, 9000)]],
    ],
    "nothing": [],
}


@pytest.mark.parametrize("name", CELL_LAYERS)
def test_disjoint_convex_cells_use_cell_index(spark, name):
    assert isinstance(check_against_brute_force(spark, CELL_LAYERS[name]), CellIndex)


@pytest.mark.parametrize("name", OTHER_LAYERS)
def test_other_layers_use_edge_index(spark, name):
    index = check_against_brute_force(spark, OTHER_LAYERS[name])
    assert isinstance(index, EdgeIndex) or not OTHER_LAYERS[name]


ring_strategy = st.lists(
    st.tuples(st.integers(0, 8), st.integers(0, 8)), min_size=3, max_size=9
)
shape_strategy = st.lists(
    st.lists(ring_strategy.map(lambda coords: ring(*coords)), min_size=1, max_size=2),
    max_size=2,
)


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(shapes=st.lists(shape_strategy, min_size=8, max_size=12))
def test_arbitrary_shapes_match_brute_force(spark, shapes):
    check_against_brute_force(spark, shapes)


def test_matches_brute_force_with_auto_broadcast_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    check_against_brute_force(spark, CELL_LAYERS["hexagons"])
    check_against_brute_force(spark, OTHER_LAYERS["holes, exclaves and damage"])
