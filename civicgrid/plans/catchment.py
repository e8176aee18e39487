"""Select and count the service requests near a suburb's centre."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.sphere import MEAN_EARTH_RADIUS_M, has_coordinates
from civicgrid.functions.times import floor_hours
from civicgrid.municipality import CATCHMENT_STATION, CATCHMENT_SUBURB
from civicgrid.operators import proximity, sheets
from civicgrid.operators.containment import PolygonIndex, index_polygons
from civicgrid.operators.readings import join_by_period
from civicgrid.operators.relational import filter_by_sample_keys, null_safe_join
from civicgrid.plans.geography import suburb_centroids
from civicgrid.plans.wind import station_readings
from civicgrid.sources.store import materialise
from civicgrid.sources.tables import read_table

ARC_MINUTE_M = math.radians(1 / 60) * MEAN_EARTH_RADIUS_M


def catchment_areas(
    spark: SparkSession,
    data_dir: str,
    suburb: str = CATCHMENT_SUBURB,
    minutes: float = 1.0,
) -> PolygonIndex:
    """Index the routing service's travel areas within ``minutes`` of any suburb named ``suburb``."""
    matching_suburbs = read_table(spark, data_dir, "suburbs").filter(
        F.col("suburb_name") == suburb
    )
    areas = read_table(spark, data_dir, "travel_areas").filter(
        F.col("isomax") <= minutes
    )
    return index_polygons(
        materialise(areas.join(matching_suburbs, "suburb_id", "left_semi")), "area_id"
    )


def catchment_subsample(
    spark: SparkSession,
    data_dir: str,
    suburb: str = CATCHMENT_SUBURB,
    minutes: float = 1.0,
) -> DataFrame:
    """Filter requests to those within ``minutes`` of travel from a suburb's centre.

    Each request is returned once, with its columns unchanged.
    """
    requests = read_table(spark, data_dir, "service_requests")
    return (
        catchment_areas(spark, data_dir, suburb, minutes)
        .within(requests)
        .drop("area_id")
    )


def catchment_hourly_wind(
    spark: SparkSession,
    data_dir: str,
    suburb: str = CATCHMENT_SUBURB,
    station: str = CATCHMENT_STATION,
) -> DataFrame:
    """Join the subsample to the station's wind readings on each request's creation hour."""
    wind = sheets.deduplicate_readings(station_readings(spark, data_dir, station))
    sample = catchment_subsample(spark, data_dir, suburb)
    sample = sample.withColumn("creation_hour", floor_hours("creation_timestamp"))
    return join_by_period(
        sample, wind.select("date_time", *sheets.WIND_COLUMNS), "creation_hour"
    )


def expand_to_touched_suburbs(
    spark: SparkSession, data_dir: str, suburb: str = CATCHMENT_SUBURB
) -> DataFrame:
    """Return all requests with coordinates in the subsample's suburbs, with an ``in_sample`` flag."""
    columns = ("notification_number", "official_suburb", "latitude", "longitude")
    sample = materialise(
        catchment_subsample(spark, data_dir, suburb).select(*columns[:2])
    )
    requests = read_table(spark, data_dir, "service_requests").filter(has_coordinates())
    return (
        filter_by_sample_keys(requests, sample, "official_suburb")
        .join(
            sample.selectExpr("notification_number", "1 AS hit"),
            "notification_number",
            "left",
        )
        .select(*columns, F.col("hit").isNotNull().alias("in_sample"))
    )


def travel_area_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and open requests inside each travel area."""
    areas = read_table(spark, data_dir, "travel_areas")
    conditions = {
        "requests": F.lit(True),
        "open_requests": F.isnull("completion_timestamp"),
    }
    requests = read_table(spark, data_dir, "service_requests")
    counts = index_polygons(areas, "area_id").count_inside(requests, conditions)
    return (
        areas.drop("shape").join(counts, "area_id", "left").fillna(0, list(conditions))
    )


def arc_minute_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean distance of requests within one arcminute of each suburb centroid."""
    centroids = suburb_centroids(spark, data_dir).dropna(subset=["longitude"])
    centroids = materialise(proximity.select_as_targets(centroids, "suburb_id"))
    position_counts = (
        read_table(spark, data_dir, "service_requests")
        .groupBy(*proximity.POSITION)
        .count()
    )
    totals = (
        proximity.join_positions_within_radius(position_counts, centroids, ARC_MINUTE_M)
        .groupBy(*proximity.TARGET_POSITION)
        .agg(
            F.sum("count").alias("requests"),
            F.expr("sum(count * distance_m) / sum(count)").alias("mean_distance_m"),
        )
    )
    joined = null_safe_join(centroids, totals, proximity.TARGET_POSITION)
    return joined.select("suburb_id", "requests", "mean_distance_m").fillna(
        0, ["requests"]
    )
