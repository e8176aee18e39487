import math

import pytest

from civicgrid.operators import polygons
from civicgrid.operators.overlay import compute_overlap_areas
from civicgrid.plans import geography
from tests import brute_force
from tests.support import assert_rows, box, data_dir, layer, records, ring, write_tables

BOW_TIE = ring((0, 0), (4, 4), (4, 0), (0, 4))
INVALID_SHAPES = [
    [
        [
            box(0, 0, 9, 9)[::-1],
            box(1, 1, 2, 2),
            ring((3, 3), (4, 4), (3, 3)),
            box(5, 5, 6, 6)[::-1],
        ]
    ],
    [[ring((0, 0), (0, 0), (4, 0), (None, 1), (4, 4), (4, 4))]],
    [[ring((1, 1), (2, 2), (1, 1), (2, 2)), box(0, 0, 1, 1)], [box(3, 3, 4, 4)]],
    [[BOW_TIE]],
    [[ring((0, 0), (4, 0), (4, 4), (2, 0), (0, 4))]],
    [[ring((0, 0), (1, 1), (2, 2))]],
    [[ring((0, 0), (1, 0), (2, 0), (3, 0), (3, 3))]],
    [[[]], []],
    [],
    None,
]


def expected_clean_vertices(areas: list[dict]) -> list[tuple]:
    expected = []
    for area in areas:
        for polygon_no, polygon in enumerate(area["shape"] or [], 1):
            rings = [
                brute_force.repair_ring(r, is_shell=n == 0)
                for n, r in enumerate(polygon)
            ]
            for ring_no, points in enumerate(rings if rings and rings[0] else [], 1):
                self_intersects = brute_force.is_self_intersecting(points)
                key = (area["area_id"], polygon_no, ring_no)
                expected += [
                    (*key, n, float(x), float(y), self_intersects)
                    for n, (x, y) in enumerate(points, 1)
                ]
    return expected


def test_centroids(spark):
    offset = 2e6
    shapes = [
        [[box(0, 0, 4, 4), box(0, 0, 2, 2)]],
        [[box(0, 0, 2, 2)[::-1]], [box(8, 0, 10, 2)[:-1]]],
        [[box(offset, -offset, offset + 0.25, -offset + 0.5)]],
        [[ring((0, 0), (1, 1), (2, 2))]],
        [[[]]],
        None,
    ]
    expected = [
        (0, 12.0, 7 / 3, 7 / 3),
        (1, 8.0, 5.0, 1.0),
        (2, 0.125, offset + 0.125, 0.25 - offset),
    ]
    expected += [(key, 0.0, None, None) for key in (3, 4, 5)]
    assert_rows(polygons.with_centroid(layer(spark, shapes)).drop("shape"), expected)


def test_repairs_invalid_rings(spark, tmp_path):
    areas = [
        {"area_id": key, "shape": shape} for key, shape in enumerate(INVALID_SHAPES)
    ]
    folder = write_tables(tmp_path, travel_areas=areas)
    assert_rows(
        geography.clean_travel_areas(spark, folder), expected_clean_vertices(areas)
    )


def test_repairs_travel_areas(spark):
    expected = expected_clean_vertices(records("travel_areas"))
    assert any(row[-1] for row in expected)
    assert_rows(geography.clean_travel_areas(spark, data_dir()), expected, tolerance=0)


def test_polygon_repair_is_idempotent(spark):
    shapes = INVALID_SHAPES + [area["shape"] for area in records("travel_areas")]
    repaired_df = polygons.repair_polygons(layer(spark, shapes))
    assert polygons.repair_polygons(repaired_df).collect() == repaired_df.collect()


def test_overlap_handles_concavity_holes_and_very_large_polygons(spark):
    u_shape = ring((0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6))
    left = [[[u_shape]], [[box(-5000, -5000, 5000, 1)[::-1]]], None]
    right = [
        [[box(1, 1, 5, 5), box(1.5, 3, 2.5, 4)]],
        [[ring((0, 0), (6, 6), (6, 0))]],
        [[box(3, -9000, 9000, 9000)]],
        [[box(6, 2, 7, 3)]],
    ]
    overlaps_df = compute_overlap_areas(
        layer(spark, left, "a"), "a", layer(spark, right, "b"), "b"
    )
    expected = [
        (0, 0, 9.5),
        (0, 1, 16.0),
        (0, 2, 14.0),
        (1, 1, 5.5),
        (1, 2, 4997.0 * 5001),
    ]
    assert_rows(overlaps_df.select("a", "b", "overlap"), expected)


def test_overlay_matches_brute_force_clipping(spark):
    def to_mercator(lon, lat):
        y = math.log(math.tan(math.radians(45 + lat / 2)))
        return 6378137 * math.radians(lon), 6378137 * y

    expected = {}
    for cell in records("hex_polygons", "sf0.001"):
        outline = [
            to_mercator(*vertex) for vertex in brute_force.corners(cell["shape"][0][0])
        ]
        for suburb in records("suburbs", "sf0.001"):
            overlap = sum(
                brute_force.clipped_area(brute_force.corners(r), outline)
                * (-1 if n else 1)
                for polygon in suburb["shape"] or []
                for n, r in enumerate(polygon)
            )
            if overlap >= 1:
                expected[cell["hex_index"], suburb["suburb_id"]] = overlap

    result = geography.hex_suburb_overlay(spark, data_dir("sf0.001")).collect()
    assert {row[:2]: row.overlap_m2 for row in result} == pytest.approx(
        expected, abs=1e-4
    )
    assert all(0 < share <= 1 + 1e-9 for row in result for share in row[3:])
