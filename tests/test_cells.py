import json
import logging
import math

import pytest
from pyspark.sql import functions as F

from civicgrid.functions.cell_ids import get_cell_ancestor, cell_to_string, parse_cell
from civicgrid.functions.sphere import BoundingBox
from civicgrid.operators.cells import assign_cells, build_failure_report
from civicgrid.operators.containment import index_polygons
from civicgrid.operators.h3 import with_h3_cell
from civicgrid.plans.indexing import JoinThresholdExceeded, publish_indexed
from civicgrid.sources import store
from tests.support import assert_rows, box, make_dataframe, layer, records

KNOWN_CELLS = [
    (-33.85943, 18.67784, "88ad361801fffff"),
    (-33.85570, 18.66877, "88ad361803fffff"),
    (-33.86316, 18.68692, "88ad36180dfffff"),
    (-33.85196, 18.65969, "88ad361815fffff"),
    (-33.87284, 18.52249, "88ad360225fffff"),
    (-34.07892, 18.84894, "88ad36d5e1fffff"),
    (-33.91779, 18.63875, "88ad361127fffff"),
    (-33.91723, 18.63590, "88ad361ac9fffff"),
]


def assert_cells(spark, cases, resolution):
    points_df = make_dataframe(
        spark, [case[:2] for case in cases], "latitude double, longitude double"
    )
    indexed_df = with_h3_cell(points_df, "cell", resolution)
    assert_rows(indexed_df.withColumn("cell", cell_to_string("cell")), cases)


def test_returns_known_cell_ids_and_null_for_invalid_coordinates(spark):
    invalid_cases = [(None, 18.0, None), (-33.0, 378.6, None), (-95.0, 18.0, None)]
    assert_cells(spark, KNOWN_CELLS + invalid_cases, 8)


@pytest.mark.parametrize("resolution", [8, 9, 10])
def test_published_centroids_map_to_their_cell_ids(spark, resolution):
    cases = []
    for document in records("hex_documents"):
        if document["geojson"].rstrip().endswith("]}"):
            properties = (
                f["properties"] for f in json.loads(document["geojson"])["features"]
            )
            cases += [
                (p["centroid_lat"], p["centroid_lon"], p["index"])
                for p in properties
                if p.get("resolution") == resolution and p.get("index")
            ]
    assert cases
    assert_cells(spark, cases, resolution)


@pytest.mark.parametrize("resolution", [0, 1, 14, 15])
def test_coarsest_and_finest_resolutions_produce_valid_ids(spark, resolution):
    point_df = make_dataframe(
        spark, [(20.3, -26.9)], "longitude double, latitude double"
    )
    cell = F.col("cell")
    result_df = with_h3_cell(point_df, "cell", resolution).select(
        parse_cell(cell_to_string(cell)) == cell,
        cell_to_string(get_cell_ancestor(cell, resolution)),
    )
    assert_rows(result_df, [(True, "80adfffffffffff")])


@pytest.fixture(scope="module")
def indexed(spark):
    points = [
        ("inside", -26.5, 20.5),
        ("gap", -26.9377951, 20.3059204),
        ("abroad", 0.0, 0.0),
        ("half", -26.5, math.nan),
        ("none", None, math.inf),
    ]
    points = make_dataframe(
        spark, points, "notification_number string, latitude double, longitude double"
    )
    cells_df = layer(spark, [[[box(20.4, -26.6, 20.6, -26.4)]]]).withColumn(
        "id", F.lit("mapped")
    )
    index = index_polygons(cells_df, "id")
    return lambda **options: assign_cells(points, index, **options)


def test_assigns_each_match_kind(indexed):
    expected = [
        ("inside", "mapped", "polygon"),
        ("gap", "88ad86ba85fffff", "computed"),
        ("abroad", None, "outside_region"),
        ("half", None, "one_coordinate"),
        ("none", "0", "no_location"),
    ]
    assert_rows(indexed().drop("latitude", "longitude"), expected)


def test_one_missing_coordinate_can_count_as_no_location(indexed):
    no_location_df = indexed(missing="any").filter("h3_level8_index = '0'")
    assert_rows(no_location_df.select("notification_number"), [("half",), ("none",)])


@pytest.mark.parametrize("eligible, breached", [(1000, False), (999, True), (0, False)])
def test_reports_breach_only_when_failure_rate_exceeds_threshold(
    spark, eligible, breached
):
    points_df = spark.range(eligible).selectExpr(
        "id", "1D AS longitude", "1D AS latitude"
    )
    assert build_failure_report(points_df, F.col("id") > 0).first().breached is breached


def test_strict_mode_raises_after_quarantining_failed_joins(
    spark, indexed, tmp_path, caplog
):
    with pytest.raises(JoinThresholdExceeded):
        publish_indexed(indexed(), str(tmp_path), strict=True)
    quarantine_df = store.read_published_table(spark, f"{tmp_path}/failed_joins")
    assert_rows(quarantine_df.select("notification_number"), [("gap",), ("abroad",)])
    assert not store.versions(spark, f"{tmp_path}/indexed_requests")

    caplog.clear()
    assert publish_indexed(indexed(), str(tmp_path)).count() == 5
    assert any(record.levelno == logging.ERROR for record in caplog.records)


def test_computed_cell_is_never_null(spark):
    points_df = make_dataframe(
        spark, [(18.95, -34.3), (20.0, -27.0)], "longitude double, latitude double"
    )
    empty_index = index_polygons(make_dataframe(spark, [], "hex_polygons"), "hex_index")
    assigned_df = assign_cells(
        points_df, empty_index, region=BoundingBox(16, 23, -35, -24)
    )
    result_df = assigned_df.select("match_kind", F.isnull("h3_level8_index"))
    assert_rows(result_df, [("computed", False)] * 2)
