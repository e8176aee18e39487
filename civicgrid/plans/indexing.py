"""Assign H3 cells to service requests, validate the spatial join and publish the result."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicgrid import municipality
from civicgrid.functions.cell_ids import cell_to_string
from civicgrid.functions.sphere import has_coordinates
from civicgrid.functions.times import utc_quarter
from civicgrid.municipality import NO_LOCATION_CELL, SERVICE_REGION
from civicgrid.operators import proximity
from civicgrid.operators.cells import (
    assign_cells,
    coordinate_count,
    failed_joins,
    failure_count_exprs,
    build_failure_report,
)
from civicgrid.operators.containment import PolygonIndex, index_polygons
from civicgrid.operators.h3 import with_h3_cell
from civicgrid.operators.reconcile import find_unmatched_rows
from civicgrid.operators.relational import null_safe_join
from civicgrid.session import resolve_output_folder, timed
from civicgrid.sources import request_csv, store
from civicgrid.sources.tables import read_control_copy, read_table

log = logging.getLogger(__name__)

POINT_COLUMNS = ("notification_number", "latitude", "longitude")


class JoinThresholdExceeded(RuntimeError):
    """Raised when the share of geolocated requests matching no hexagon exceeds the threshold."""


def hexagons(spark: SparkSession, data_dir: str) -> PolygonIndex:
    """Build a spatial index of the trusted hexagon layer for point-in-polygon joins."""
    return index_polygons(read_table(spark, data_dir, "hex_polygons"), "hex_index")


def requests_in_hexagons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that fall within a hexagon, with the matching ``hex_index``."""
    return hexagons(spark, data_dir).within(
        read_table(spark, data_dir, "service_requests")
    )


def indexed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests with ``h3_level8_index`` and ``match_kind``, without writing output."""
    return assign_cells(
        read_table(spark, data_dir, "service_requests"), hexagons(spark, data_dir)
    )


def publish_indexed(
    indexed: DataFrame,
    output_dir: str,
    strict: bool = False,
    max_rate: float = municipality.MAX_JOIN_FAILURE_RATE,
) -> DataFrame:
    """Write ``indexed_requests`` and quarantine spatial join failures in ``failed_joins``.

    A failure rate above ``max_rate`` is logged as an error. If ``strict``, it also fails the job:
    the quarantine table is kept for inspection, and the previous indexed table stays current.
    """
    quarantine_path = f"{output_dir}/failed_joins"
    observation = Observation()
    observed = indexed.observe(
        observation, *failure_count_exprs(F.col("match_kind") == "polygon")
    )
    with store.new_version(
        indexed.sparkSession, f"{output_dir}/indexed_requests"
    ) as folder:
        stored = store.write_parquet(observed, folder)
        store.publish_table(
            failed_joins(stored).select(*POINT_COLUMNS), quarantine_path
        )
        failed = observation.get["failed"]
        eligible = observation.get["eligible"]
        log.info("%d of %d located requests lie in no hexagon", failed, eligible)
        if eligible and failed / eligible > max_rate:
            message = f"Join failure rate {failed / eligible:.5f} > {max_rate}; see {quarantine_path}"
            log.error(message)
            if strict:
                raise JoinThresholdExceeded(message)
    return stored


def publish_unreconciled(
    indexed: DataFrame, control: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``unreconciled_requests``: the indexed rows, with their cells, that the copy lacks."""
    observation = Observation()
    missing = find_unmatched_rows(indexed, control).observe(
        observation, F.count("*").alias("rows")
    )
    stored = store.publish_table(missing, f"{output_dir}/unreconciled_requests")
    count = observation.get["rows"]
    log.log(
        logging.WARNING if count else logging.INFO,
        "The control copy lacks %d requests",
        count,
    )
    return stored


@timed("Indexing the service requests")
def index_service_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return every request with its resolution-8 H3 cell and ``match_kind``.

    Publishes the indexed table, quarantines failed joins and reconciles with the control copy.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    indexed = publish_indexed(indexed_requests(spark, data_dir), output_dir, strict)
    publish_unreconciled(indexed, read_control_copy(spark, data_dir), output_dir)
    return indexed


def hex_point_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (hexagon, request) pairs where the request is strictly inside the hexagon."""
    pairs = hexagons(spark, data_dir).pairs(
        read_table(spark, data_dir, "service_requests")
    )
    return pairs.selectExpr("hex_index AS h3_level8_index", "notification_number")


def join_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the join failure rate of geolocated requests and its threshold check."""
    joined = hexagons(spark, data_dir).locate(
        read_table(spark, data_dir, "service_requests")
    )
    return build_failure_report(joined, F.col("hex_index").isNotNull())


def unmatched_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius_m: float = 5000.0,
) -> DataFrame:
    """Quarantine geolocated requests that match no hexagon, with the nearest centroid if any.

    A centroid within ``radius_m`` indicates a gap in the layer; none indicates a bad coordinate.
    """
    unmatched = _get_unmatched_requests(spark, data_dir)
    centroids = proximity.select_as_targets(
        read_table(spark, data_dir, "hex_polygons"),
        "hex_index",
        "centroid_lon",
        "centroid_lat",
    )
    with_nearest = proximity.with_nearest_target(
        store.materialise(unmatched), centroids, "hex_index", radius_m
    )
    return store.publish_table(
        with_nearest.withColumnRenamed("hex_index", "nearest_hex_index"),
        f"{resolve_output_folder(spark, output_dir)}/unmatched_requests",
    )


def fallback_cells_worldwide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the H3 cell of each geolocated request that matches no hexagon, worldwide.

    ``in_layer`` is true if the layer contains that cell, e.g. for a point on a hexagon boundary.
    """
    cell_col = "h3_level8_index"
    resolution = municipality.HEX_RESOLUTION
    with_cells = with_h3_cell(
        _get_unmatched_requests(spark, data_dir), cell_col, resolution, worldwide=True
    )
    layer = read_table(spark, data_dir, "hex_polygons").selectExpr(
        f"hex_index AS {cell_col}"
    )
    return (
        with_cells.withColumn(cell_col, cell_to_string(cell_col))
        .join(layer.withColumn("listed", F.lit(True)), cell_col, "left")
        .select(*POINT_COLUMNS, cell_col, F.col("listed").isNotNull().alias("in_layer"))
    )


def request_h3_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's H3 cell at resolutions 8, 9 and 10 directly from its coordinates."""
    requests = read_table(spark, data_dir, "service_requests").select(*POINT_COLUMNS)
    for resolution in (8, 9, 10):
        requests = _with_computed_cell(requests, resolution)
    return requests.drop("latitude", "longitude")


def reconcile_request_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the indexed requests that do not match the control copy as ``cell_mismatches``.

    Each row has the indexed cell, the control cell and a ``problem`` code: ``missing`` (key not in
    the control copy), ``cell`` (cells differ) or ``other_columns`` (only other columns differ).
    If the control copy has no cell column, it is computed from the copy's own coordinates.
    """
    key = "notification_number"
    cell_col = "h3_level8_index"
    control = read_control_copy(spark, data_dir)
    if cell_col not in control.columns:
        control = _with_computed_cell(control, municipality.HEX_RESOLUTION)
    indexed, control = map(
        store.materialise, (indexed_requests(spark, data_dir), control)
    )
    unmatched = find_unmatched_rows(indexed, control).select(
        *POINT_COLUMNS, cell_col, "match_kind"
    )

    cell_counts = control.dropna(subset=[key]).groupBy(key, cell_col).count()
    key_stats = cell_counts.groupBy(key).agg(
        F.sum("count").alias("copy_rows"), F.min(cell_col).alias("lowest")
    )
    mismatches = null_safe_join(
        null_safe_join(unmatched, key_stats, [key]), cell_counts, [key, cell_col]
    ).selectExpr(
        *unmatched.columns,
        "coalesce(copy_rows, 0) AS copy_rows",
        "nvl2(copy_rows, nvl2(count, 'other_columns', 'cell'), 'missing') AS problem",
        f"nvl2(count, {cell_col}, lowest) AS copy_index",
    )
    return store.publish_table(
        mismatches, f"{resolve_output_folder(spark, output_dir)}/cell_mismatches"
    )


def validate_cells_against_h3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the layer by counting, per hexagon, the requests whose computed H3 ID differs."""
    requests = requests_in_hexagons(spark, data_dir).filter(SERVICE_REGION.contains())
    is_mismatch = ~cell_to_string("computed").eqNullSafe(F.col("hex_index"))
    return (
        with_h3_cell(requests, "computed", municipality.HEX_RESOLUTION)
        .groupBy("hex_index")
        .agg(F.count("*").alias("requests"), F.count_if(is_mismatch).alias("differing"))
        .withColumn("is_match", F.col("differing") == 0)
    )


def export_indexed_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export indexed requests as gzipped CSV partitioned by quarter, and summarise the output."""
    quarter = F.coalesce(utc_quarter("creation_timestamp"), F.lit("unknown"))
    requests = indexed_requests(spark, data_dir).drop("match_kind")
    requests = requests.withColumn("creation_quarter", quarter)
    with store.new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/indexed_csv"
    ) as folder:
        request_csv.write_export(requests, folder, "creation_quarter")

    cell = F.col("h3_level8_index")
    return (
        request_csv.read_export(spark, folder, requests.schema)
        .groupBy("creation_quarter")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(cell == NO_LOCATION_CELL).alias("no_location"),
            F.count_distinct(F.nullif(cell, F.lit(NO_LOCATION_CELL))).alias(
                "distinct_cells"
            ),
            F.min("notification_number").alias("first_number"),
            F.max("notification_number").alias("last_number"),
        )
    )


def _get_unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_table(spark, data_dir, "service_requests").select(*POINT_COLUMNS)
    joined = hexagons(spark, data_dir).locate(points.filter(has_coordinates()))
    return joined.filter("hex_index IS NULL").drop("hex_index")


def _with_computed_cell(points: DataFrame, resolution: int) -> DataFrame:
    cell_col = f"h3_level{resolution}_index"
    no_location_case = F.when(coordinate_count() == 0, NO_LOCATION_CELL)
    with_cells = with_h3_cell(points, cell_col, resolution, SERVICE_REGION.contains())
    return with_cells.withColumn(
        cell_col, no_location_case.otherwise(cell_to_string(cell_col))
    )
