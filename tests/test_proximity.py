import datetime
import math
import random

import pytest

from civicgrid.operators import proximity
from civicgrid.operators.repeats import find_latest_nearby
from tests.brute_force import haversine_metres
from tests.support import assert_rows, make_dataframe, parse_utc

POINT_SCHEMA = "n int, longitude double, latitude double"
TARGET_SCHEMA = "id int, target_lon double, target_lat double"


def generate_points_near(rng, count, lon, lat, lon_spread, lat_spread):
    return [
        (
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            max(-90.0, min(90.0, lat + rng.uniform(-lat_spread, lat_spread))),
        )
        for _ in range(count)
    ]


def generate_global_points(rng, count):
    """Generate points in a town, across the antimeridian at the equator, and near both poles."""
    regions = [
        (20, -27, 0.02, 0.02),
        (180, 0, 0.02, 0.02),
        (0, 90, 180, 0.02),
        (0, -90, 180, 0.02),
    ]
    return [
        point
        for region in regions
        for point in generate_points_near(rng, count, *region)
    ]


def make_indexed_dataframe(spark, points, schema):
    return make_dataframe(
        spark, [(n, *point) for n, point in enumerate(points)], schema
    )


def assert_nearest(spark, points, targets, radius):
    invalid_points = [(None, None), (20.0, math.nan), (380.0, -27.0), (20.0, -91.0)]
    expected = [(len(points) + n, None, None) for n in range(len(invalid_points))]
    for n, point in enumerate(points):
        distance, key = min(
            (haversine_metres(point, target), key) for key, target in enumerate(targets)
        )
        expected.append((n, key, distance) if distance <= radius else (n, None, None))
    points_df, targets = make_indexed_dataframe(
        spark, points + invalid_points, POINT_SCHEMA
    ), make_indexed_dataframe(spark, targets + invalid_points, TARGET_SCHEMA)
    result = proximity.with_nearest_target(points_df, targets, "id", radius)
    assert_rows(result.select("n", "id", "distance_m"), expected)


@pytest.mark.parametrize("radius", [500, 3_000_000])
def test_radius_join_matches_brute_force_worldwide(spark, radius):
    rng = random.Random(1)
    points = generate_global_points(rng, 60)
    targets = generate_global_points(rng, 20)
    distances = (
        (n, k, haversine_metres(p, t))
        for n, p in enumerate(points)
        for k, t in enumerate(targets)
    )
    pairs_df = proximity.join_within_radius(
        make_indexed_dataframe(spark, points, POINT_SCHEMA),
        make_indexed_dataframe(spark, targets, TARGET_SCHEMA),
        radius,
    )
    assert_rows(
        pairs_df.select("n", "id", "distance_m"),
        [d for d in distances if d[2] <= radius],
    )


def test_nearest_with_duplicate_coordinates_and_exact_ties(spark):
    rng = random.Random(2)
    targets = generate_points_near(rng, 30, 180, 0, 0.02, 0.02) * 2 + [
        (10.001953125, 5.0),
        (9.998046875, 5.0),
    ]
    points = (
        generate_points_near(rng, 200, 180, 0, 0.03, 0.03)
        + targets[:5] * 2
        + [(10.0, 5.0)]
    )
    assert_nearest(spark, points, targets, 500)


def test_nearest_with_dense_targets(spark):
    rng = random.Random(3)
    targets = generate_points_near(
        rng, 400, 20, -27, 0.001, 0.001
    ) + generate_points_near(rng, 30, 20, -27, 0.02, 0.02)
    points = generate_points_near(
        rng, 150, 20, -27, 0.002, 0.002
    ) + generate_points_near(rng, 150, 20, -27, 0.03, 0.03)
    assert_nearest(spark, points, targets, 500)


def test_nearest_without_targets(spark):
    result = proximity.with_nearest_target(
        make_indexed_dataframe(spark, [(1, 1)], POINT_SCHEMA),
        make_dataframe(spark, [], TARGET_SCHEMA),
        "id",
        9,
    )
    assert_rows(result.select("n", "id"), [(0, None)])


@pytest.mark.parametrize(
    "block_rows", [100_000, 7], ids=["plain", "hot days cut into blocks"]
)
def test_find_latest_nearby_matches_brute_force(spark, block_rows):
    rng = random.Random(4)
    locations = generate_points_near(rng, 120, 20, -27, 0.0012, 0.0012)
    reports = sorted(
        (
            parse_utc("2024-01-01") + datetime.timedelta(hours=3 * rng.randrange(160)),
            f"{n:04}",
            rng.choice(["leak", "leak", "lamp", None]),
            *rng.choice([locations[0], rng.choice(locations), rng.choice(locations)]),
        )
        for n in range(900)
    )
    expected = {}
    for index, (timestamp, key, category, *point) in enumerate(reports):
        for earlier_timestamp, earlier_key, earlier_category, *earlier_point in reports[
            :index
        ]:
            gap_seconds, distance = int(
                (timestamp - earlier_timestamp).total_seconds()
            ), haversine_metres(point, earlier_point)
            if (
                category
                and category == earlier_category
                and gap_seconds <= 86400
                and distance <= 50
            ):
                expected[key] = (key, earlier_key, gap_seconds, distance)

    reports += [
        (None, "no time", "leak", *locations[0]),
        (timestamp, "no place", "leak", None, 1e300),
    ]
    schema = "t timestamp, k string, c string, longitude double, latitude double"
    df = make_dataframe(spark, reports, schema)
    assert {0, 86400} <= {gap_seconds for _, _, gap_seconds, _ in expected.values()}
    assert_rows(
        find_latest_nearby(df, "k", "c", "t", 50, 86400, block_rows), expected.values()
    )
