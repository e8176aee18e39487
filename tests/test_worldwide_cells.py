import math

import pytest
from pyspark.sql import functions as F

from civicgrid.functions import icosahedron
from civicgrid.functions.cell_ids import cell_to_string, parse_cell
from civicgrid.operators.h3 import with_h3_cell
from civicgrid.plans import indexing, indexing_sql
from tests.support import assert_rows, data_dir, make_dataframe, records, rows, run_sql

# (latitude, longitude, cell ID) for examples in the public H3 documentation and the point (0, 0).
REFERENCE_CELLS = [
    (37.3615593, -122.0553238, "87283472bffffff"),
    (37.769377, -122.388903, "89283082e73ffff"),
    (37.775938728915946, -122.41795063018799, "8928308280fffff"),
    (40.689167, -74.044444, "8a2a1072b59ffff"),
    (45.0, 40.0, "822d57fffffffff"),
    (20.0, 123.0, "824b9ffffffffff"),
    (0.0, 0.0, "88754e6499fffff"),
]


@pytest.fixture(scope="module")
def globe(spark):
    """Return evenly distributed points on a Fibonacci sphere, with their unit vectors."""
    count = 400_000
    golden_angle = 180 * (3 - math.sqrt(5))
    return spark.range(count + 1).selectExpr(
        f"2D * id / {count} - 1 AS z",
        "degrees(asin(z)) AS latitude",
        f"id * {golden_angle}D % 360 - 180 AS longitude",
        "cos(asin(z)) * cos(radians(longitude)) AS x",
        "cos(asin(z)) * sin(radians(longitude)) AS y",
    )


@pytest.mark.parametrize("latitude, longitude, cell", REFERENCE_CELLS)
def test_cell_ids_match_h3_reference(spark, latitude, longitude, cell):
    points_df = make_dataframe(
        spark, [(latitude, longitude), (91.0, 0.0)], "latitude double, longitude double"
    )
    result_df = with_h3_cell(points_df, "cell", int(cell[1], 16), worldwide=True)
    assert_rows(result_df.select(cell_to_string("cell")), [(cell,), (None,)])


def test_north_to_south_numbering_places_pentagons_at_icosahedron_vertices():
    faces = [vertices for band in icosahedron.FACE_BANDS for vertices in band]
    for face, vertices in enumerate(faces):
        base_cells = [
            icosahedron.base_cell_at(face, coords)[0]
            for coords in ((2, 0), (0, 2), (-2, -2))
        ]
        assert tuple(base_cells) == vertices


@pytest.mark.parametrize("resolution", [0, 2, 3])
def test_every_valid_id_maps_to_one_compact_region_across_faces_and_pentagons(
    globe, resolution
):
    points_by_cell = with_h3_cell(globe, "cell", resolution, worldwide=True).groupBy(
        "cell"
    )
    widths_df = points_by_cell.agg(
        F.greatest(*(F.max(axis) - F.min(axis) for axis in "xyz")).alias("width")
    )
    valid_count_expr = F.count(parse_cell(cell_to_string("cell")))
    cell_count, valid_count, max_width = widths_df.agg(
        F.count("*"), valid_count_expr, F.max("width")
    ).first()
    assert cell_count == valid_count == 2 + 120 * 7**resolution
    assert max_width < 0.45 / math.sqrt(7) ** resolution


def test_non_null_local_cell_ids_match_worldwide_ids(globe):
    indexed_df = with_h3_cell(
        with_h3_cell(globe, "local", 8), "anywhere", 8, worldwide=True
    )
    local_count, match_count = indexed_df.agg(
        F.count("local"), F.expr("count_if(local = anywhere)")
    ).first()
    assert local_count == match_count > 1000


def test_worldwide_fallback_assigns_cell_to_every_unmatched_request(spark):
    indexed_rows = rows(run_sql(indexing_sql.REQUEST_CELLS, data_dir("sf0.1")))
    unmatched_cells = {
        request_id: cell
        for request_id, cell, match_type in indexed_rows
        if match_type in ("computed", "outside_region")
    }
    layer_cell_ids = {cell["hex_index"] for cell in records("hex_polygons", "sf0.1")}
    fallback_rows = rows(indexing.fallback_cells_worldwide(spark, data_dir("sf0.1")))
    assert (
        len(fallback_rows) == len(unmatched_cells) and None in unmatched_cells.values()
    )
    for request_id, _, _, cell, in_layer in fallback_rows:
        assert (
            cell
            and unmatched_cells[request_id] in (cell, None)
            and in_layer == (cell in layer_cell_ids)
        )
