"""Reporting tables for maps and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.functions.cell_ids import (
    get_cell_ancestor,
    get_cell_resolution,
    cell_to_string,
)
from civicgrid.functions.numbers import bucketize
from civicgrid.functions.text import abbreviate
from civicgrid.functions.times import DAY_SECONDS, rounded_hours_between
from civicgrid.municipality import CATCHMENT_SUBURB, SERVICE_REGION
from civicgrid.operators import hotspots, summaries
from civicgrid.operators.h3 import with_h3_cell
from civicgrid.operators.relational import null_safe_join
from civicgrid.operators.repeats import find_latest_nearby
from civicgrid.plans.catchment import catchment_subsample
from civicgrid.plans.indexing import indexed_requests, requests_in_hexagons
from civicgrid.session import resolve_output_folder
from civicgrid.sources import geojson, store
from civicgrid.sources.tables import read_table

# Directorate abbreviations for the map legend and the box plot axis, applied in order.
MAP_ABBREVIATIONS = (("AND", "&"), ("MANAGEMENT", "MAN"))
CHART_ABBREVIATIONS = (
    ("COMMUNITY SERVICES AND HEALTH", "COMM SERV & HEALTH"),
    ("MANAGEMENT", "MAN"),
)

# Class breaks for request counts, and how many cells a directorate must dominate to get a colour.
MAP_COUNT_BREAKS = (0, 20, 100, 500, 2000, 4000)
MAP_MIN_CELLS_WON = 40
MAP_PROPERTIES = {
    "hex_index": "string",
    "directorate": "string",
    "sr_count": "bigint",
    "total_sr_poly": "bigint",
    "prevalence": "bigint",
    "count_class": "int",
}

DURATION = "duration_to_completion_hours"


def directorate_map(
    indexed: DataFrame, hexagons: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each hexagon's most frequent directorate, total, count class and ``keep`` columns."""
    dominant = summaries.find_dominant_category(
        indexed, "h3_level8_index", "directorate"
    )
    label = F.when(F.col("prevalence") < MAP_MIN_CELLS_WON, "Other").otherwise(
        abbreviate(F.col("directorate"), MAP_ABBREVIATIONS)
    )
    cells = dominant.select(
        F.col("h3_level8_index").alias("hex_index"),
        label.alias("directorate"),
        F.col("winner_count").alias("sr_count"),
        F.col("total").alias("total_sr_poly"),
        "prevalence",
        bucketize(F.col("total"), MAP_COUNT_BREAKS).alias("count_class"),
    )
    return null_safe_join(hexagons.select("hex_index", *keep), cells, ["hex_index"])


def duration_boxplot(requests: DataFrame) -> DataFrame:
    """Compute box plot statistics of hours to completion per abbreviated directorate."""
    label = abbreviate(F.col("directorate"), CHART_ABBREVIATIONS)
    return summaries.log_boxplot_stats(
        requests.withColumn("directorate", label), "directorate", DURATION
    )


def hex_directorate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hexagon's request volume and dominant directorate, with rare ones as "Other"."""
    hexagons = read_table(spark, data_dir, "hex_polygons")
    return directorate_map(indexed_requests(spark, data_dir), hexagons)


def export_directorate_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the map table with its geometries as line-delimited GeoJSON for rendering.

    Reads the output back and returns each feature's properties, JSON geometry and bounding box.
    """
    hexagons = read_table(spark, data_dir, "hex_polygons")
    cleaned = hexagons.withColumn("shape", shapes.clean_shape("shape"))
    polygons = cleaned.select("hex_index", shapes.closed("shape").alias("shape"))
    features = directorate_map(
        indexed_requests(spark, data_dir), polygons, keep=["shape"]
    )
    geometry = F.when(F.size("shape") > 0, geojson.shape_to_multipolygon("shape"))
    with store.new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/map_layer"
    ) as folder:
        geojson.write_feature_lines(
            features.withColumn("geometry", geometry), MAP_PROPERTIES, folder
        )

    written = geojson.read_feature_lines(spark, folder, MAP_PROPERTIES)
    return written.withColumn("shape", geojson.geometry_to_shape()).select(
        *MAP_PROPERTIES,
        F.to_json("geometry").alias("geometry"),
        F.size(F.array_distinct(shapes.vertices("shape"))).alias("distinct_vertices"),
        *shapes.degree_bounds("shape"),
    )


def completion_time_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale box plot statistics of hours to completion per directorate."""
    return duration_boxplot(
        _with_duration(read_table(spark, data_dir, "service_requests"))
    )


def catchment_completion_boxplot(
    spark: SparkSession, data_dir: str, suburb: str = CATCHMENT_SUBURB
) -> DataFrame:
    """Compute the completion time box plot to accompany a suburb's one-minute catchment release."""
    return duration_boxplot(
        _with_duration(catchment_subsample(spark, data_dir, suburb))
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up request volumes and completion times from branch level to the whole municipality."""
    requests = _with_duration(read_table(spark, data_dir, "service_requests"))
    return summaries.duration_rollup(
        requests, ("directorate", "department", "branch"), DURATION
    )


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and still open requests per directorate and day."""
    requests = read_table(spark, data_dir, "service_requests")
    return summaries.daily_backlog(
        requests, "directorate", "creation_timestamp", "completion_timestamp"
    )


def hex_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per H3 cell at resolutions 10, 9 and 8, with equal totals at each level."""
    requests = read_table(spark, data_dir, "service_requests").filter(
        SERVICE_REGION.contains()
    )
    hierarchy = F.array(
        *(get_cell_ancestor(F.col("cell"), levels_up) for levels_up in range(3))
    )
    return (
        with_h3_cell(requests, "cell", 10)
        .groupBy("cell")
        .agg(
            F.count("*").alias("all"),
            F.expr("count_if(completion_timestamp IS NULL) AS open"),
        )
        .withColumn("cell", F.explode(hierarchy))
        .groupBy(
            cell_to_string("cell").alias("hex_index"),
            get_cell_resolution("cell").alias("resolution"),
        )
        .agg(F.sum("all").alias("requests"), F.sum("open").alias("open_requests"))
    )


def hex_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hexagon's Getis-Ord Gi* score, for mapping hot and cold spots."""
    return hotspots.getis_ord(
        _count_requests_per_hexagon(spark, data_dir), "hex_index", "requests"
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent hexagons with at least twice the mean volume into regions for field crews."""
    regions = hotspots.find_hotspot_regions(
        _count_requests_per_hexagon(spark, data_dir), "hex_index", "requests"
    )
    return regions.withColumnsRenamed(
        {"region_cells": "region_hexagons", "region_total": "region_requests"}
    )


def repeat_reports(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = 50.0,
    max_gap_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Link each likely duplicate to the latest earlier request nearby with the same code."""
    requests = read_table(spark, data_dir, "service_requests").filter(
        SERVICE_REGION.contains()
    )
    links = find_latest_nearby(
        requests,
        "notification_number",
        "code",
        "creation_timestamp",
        radius_m,
        max_gap_seconds,
    )
    return links.withColumnRenamed("earlier_key", "earlier_number")


def map_point_sample(
    spark: SparkSession, data_dir: str, points_per_hexagon: int = 20
) -> DataFrame:
    """Take a deterministic, weighted sample of each hexagon's requests to limit dot map size."""
    points = requests_in_hexagons(spark, data_dir)
    points = points.select("notification_number", "hex_index", "latitude", "longitude")
    return summaries.weighted_sample(
        points, "hex_index", "notification_number", points_per_hexagon
    )


def _with_duration(requests: DataFrame) -> DataFrame:
    hours = rounded_hours_between("creation_timestamp", "completion_timestamp")
    return requests.withColumn(DURATION, hours)


def _count_requests_per_hexagon(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = requests_in_hexagons(spark, data_dir).groupBy("hex_index")
    counts = counts.agg(F.count("*").alias("requests"))
    hexagons = read_table(spark, data_dir, "hex_polygons")
    return hexagons.join(counts, "hex_index", "left").fillna(0, ["requests"])
