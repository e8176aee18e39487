"""Tests for jobs that read suburb boundaries. The Shapefiles are synthetic."""

import json
import math

import pytest

from civicgrid.functions.sphere import WEB_MERCATOR_RADIUS_M
from civicgrid.plans import geography
from tests import brute_force
from tests.support import (
    assert_rows,
    box,
    data_dir,
    records,
    make_request,
    parse_utc,
    write_tables,
)
from tests.test_sources import make_shapefile


def to_web_mercator(lon: float, lat: float) -> tuple[float, float]:
    mercator_y = math.log(math.tan(math.radians(45 + lat / 2)))
    return math.radians(lon) * WEB_MERCATOR_RADIUS_M, mercator_y * WEB_MERCATOR_RADIUS_M


def strip(west: float, east: float) -> list[dict]:
    return box(*to_web_mercator(west, -27), *to_web_mercator(east, -26))[::-1]


def test_boundary_change_maps_requests_from_current_to_proposed_suburbs(
    spark, tmp_path, caplog
):
    completed_cases = [
        (lon, parse_utc("2024-01-01")) for lon in (20.2, 20.7, 21.5, 0.0, None)
    ]
    requests = [
        make_request(
            str(n), longitude=lon, latitude=-26.5, completion_timestamp=completed_at
        )
        for n, (lon, completed_at) in enumerate([(20.2, None), *completed_cases])
    ]
    archives = [
        (
            "a.zip",
            make_shapefile(
                [("EAST", [strip(20.5, 22)]), ("HIDDEN", [strip(21, 22)])],
                "Web_Mercator",
            ),
        ),
        (
            "0 degrees.zip",
            make_shapefile([("IGNORED", [strip(20, 22)])], 'GEOGCS["WGS 84"]'),
        ),
        ("cut.zip", b"PK"),
    ]
    suburbs = [(n, "OLD", None, [[strip(20, 21)]]) for n in (2, 1)]
    input_dir = write_tables(
        tmp_path, service_requests=requests, suburbs=suburbs, source_files=archives
    )
    expected = [
        (1, "OLD", None, None, None, 2, 1),
        (1, "OLD", "a.zip", 1, "EAST", 1, 0),
        (None, None, "a.zip", 1, "EAST", 1, 0),
        (None, None, None, None, None, 1, 0),
    ]
    assert_rows(geography.boundary_change_impact(spark, input_dir), expected)
    assert "cut.zip" in caplog.text


def test_hexagon_cover_matches_published_cells(spark):
    cover_rows = geography.cover_suburbs_with_hexagons(
        spark, data_dir("sf0.001")
    ).collect()
    cover_by_index = {row.hex_index: row for row in cover_rows}
    assert len(cover_by_index) == len(cover_rows)
    suburbs = sorted(
        (s["suburb_id"], s["shape"]) for s in records("suburbs", "sf0.001")
    )

    for cell in records("hex_polygons", "sf0.001"):
        if actual := cover_by_index.get(cell["hex_index"]):
            lons, lats = zip(*brute_force.corners(cell["shape"][0][0]))
            assert actual[-4:] == pytest.approx(
                (min(lons), min(lats), max(lons), max(lats)), abs=1e-8
            )

    texts = (document["geojson"] for document in records("hex_documents", "sf0.001"))
    valid_documents = (
        json.loads(text) for text in texts if text.count("{") == text.count("}") > 0
    )
    published_cells = [
        feature["properties"]
        for document in valid_documents
        for feature in document["features"]
    ]
    checked_resolutions = set()
    for cell in (cell for cell in published_cells[::3] if cell.get("index")):
        centroid = cell["centroid_lon"], cell["centroid_lat"]
        expected_suburb_id = next(
            (
                n
                for n, shape in suburbs
                if brute_force.contains(shape, to_web_mercator(*centroid))
            ),
            None,
        )
        actual = cover_by_index.get(cell["index"])
        assert (actual and actual.suburb_id) == expected_suburb_id
        if actual:
            # The source files round centroids to seven decimal places.
            assert (actual.centroid_lon, actual.centroid_lat) == pytest.approx(
                centroid, abs=6e-8
            )
            checked_resolutions.add(actual.resolution)
    assert checked_resolutions == {8, 9, 10}
