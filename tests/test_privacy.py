import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from civicgrid.functions.sphere import WORLD_BOUNDS
from civicgrid.operators import privacy
from civicgrid.operators.utm import from_utm, to_utm
from civicgrid.plans import release
from civicgrid.sources import store
from tests.support import assert_rows, data_dir, make_dataframe, records

POINT = "longitude double, latitude double"


def test_projects_known_point_to_utm_and_snaps_to_grid(spark):
    point_df = make_dataframe(spark, [(18.63875, -33.91779)], POINT)
    projected_df = to_utm(point_df, 32734).select("easting", "northing")
    assert_rows(projected_df, [(281710.34, 6244448.48)], tolerance=0.01)
    snapped_df = privacy.generalise_location(point_df, region=WORLD_BOUNDS)
    assert_rows(snapped_df, [(281500, 6244500, 18.63649, -33.91728)], tolerance=1e-5)


def test_utm_round_trip_in_northern_zone(spark):
    points = [(3.0, 0.0), (-2.0, 48.0), (8.0, 80.0)]
    projected_df = to_utm(make_dataframe(spark, points, POINT), 32631)
    assert_rows(
        projected_df.filter("latitude = 0").select("easting", "northing"),
        [(500000.0, 0.0)],
    )
    assert_rows(
        from_utm(projected_df, 32631).select("longitude", "latitude"),
        points,
        tolerance=1e-9,
    )


def test_to_utm_rejects_non_utm_crs(spark):
    with pytest.raises(ValueError):
        to_utm(make_dataframe(spark, [], POINT), 3857)


def test_rare_values_are_counted_per_column_before_relabelling(spark):
    labels = [("a", None), ("a", None), ("A", "a"), (None, "Other")]
    result = privacy.replace_rare_values(
        make_dataframe(spark, labels, "x string, y string"), ["x", "y"], min_count=2
    )
    assert_rows(result, [("a", None)] * 2 + [("Other", "Other")] * 2)


def test_adaptive_grid_excludes_assigned_points_from_coarser_levels(spark):
    points = [(1, 10.0), (1, 20.0), (1, 400.0), (1, 900.0), (2, 10.0)]
    df = make_dataframe(spark, points, "day int, easting double").withColumn(
        "northing", F.lit(0.0)
    )
    result = privacy.with_adaptive_grid(df, ["day"], (500, 1000, 2000), min_group=2)
    expected = [
        (*point, size) for point, size in zip(points, (500, 500, 2000, 2000, None))
    ]
    assert_rows(result.select("day", "easting", "grid_m"), expected)


def test_adaptive_grid_matches_brute_force_across_tile_boundaries(spark):
    rng, sizes = random.Random(7), (2, 4, 8, 16)
    points = [
        (n, rng.randrange(-400, 400) / 4, rng.randrange(-400, 400) / 4)
        for n in range(6000)
    ]
    assignments = {}
    for size in sizes:
        ids_by_node = defaultdict(list)
        for n, *coords in (point for point in points if point[0] not in assignments):
            ids_by_node[tuple(round(value / size) * size for value in coords)].append(n)
        for node, point_ids in ids_by_node.items():
            if len(point_ids) >= 3:
                assignments |= dict.fromkeys(point_ids, (size, *node))

    df = make_dataframe(spark, points, "n int, easting double, northing double")
    result = privacy.with_adaptive_grid(df, [], sizes, min_group=3).drop(
        "easting", "northing"
    )
    assert_rows(result, [(n, *assignments.get(n, [None] * 3)) for n, _, _ in points])


def test_release_contains_only_allowed_columns_and_is_overwritten_on_rerun(
    spark, tmp_path
):
    initial_count = release.release_catchment_requests(
        spark, data_dir("sf0.001"), str(tmp_path)
    ).count()
    release.release_catchment_requests(spark, data_dir("sf0.001"), str(tmp_path))
    published_df = store.read_published_table(spark, f"{tmp_path}/release")
    assert tuple(published_df.columns) == privacy.RELEASE_COLUMNS
    assert published_df.count() == initial_count > 0


def test_release_supports_keyed_pseudonyms(spark):
    # Dummy secret for testing only.
    folder, secret = data_dir("sf0.001"), "a"
    released = release.release_catchment_requests(
        spark, folder, secret=secret
    ).collect()
    valid_pseudonyms = {
        row.pseudonym
        for row in release.pseudonymise_keyed(spark, folder, secret).collect()
    }
    assert released and {row.hash_id for row in released} <= valid_pseudonyms


def test_keyed_pseudonyms_depend_only_on_secret_and_notification_number(spark):
    # Dummy secrets for testing only.
    rows_a, rows_b = (
        release.pseudonymise_keyed(spark, data_dir(), s).collect() for s in ("a", "b")
    )
    tables = ("service_requests", "request_updates")
    expected_keys = {
        (name, row["notification_number"]) for name in tables for row in records(name)
    }
    assert sorted(row[:2] for row in rows_a) == sorted(expected_keys)
    assert (
        len({row[1:] for row in rows_a})
        == len({row[1] for row in rows_a})
        == len({r[2] for r in rows_a})
    )
    assert not {row.pseudonym for row in rows_a} & {row.pseudonym for row in rows_b}
