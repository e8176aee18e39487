"""Profile, repair, reproject and overlay the spatial layers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.functions.cell_ids import get_cell_resolution, cell_to_string
from civicgrid.functions.sphere import from_mercator, has_coordinates, to_mercator
from civicgrid.functions.text import normalise_name
from civicgrid.municipality import METRIC_SRID, SERVICE_REGION
from civicgrid.operators import polygons, tiling
from civicgrid.operators.containment import index_polygons
from civicgrid.operators.h3 import cells_in_tiles
from civicgrid.operators.overlay import compute_overlap_areas
from civicgrid.operators.relational import null_safe_join
from civicgrid.operators.utm import from_utm, to_utm
from civicgrid.session import resolve_output_folder
from civicgrid.sources import files, geojson, shapefile, store
from civicgrid.sources.tables import read_source_files, read_table

LAYER_SRIDS = {
    "hex_polygons": 4326,
    "suburbs": 3857,
    "travel_areas": 4326,
    "service_requests": 4326,
}

# Cells are generated per tile of this size, so even a very large suburb is split across tasks.
COVER_TILE_DEGREES = 1 / 32


def layer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per spatial layer with its feature count, geometry type and bounding box."""
    profiles = (
        polygons.profile_layer(read_table(spark, data_dir, name), name, srid)
        for name, srid in LAYER_SRIDS.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def suburb_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each suburb's area and centroid in Web Mercator, plus the centroid in lon/lat."""
    lon, lat = from_mercator(F.col("centroid_x"), F.col("centroid_y"))
    return polygons.with_centroid(read_table(spark, data_dir, "suburbs")).select(
        "suburb_id",
        "suburb_name",
        F.col("area").alias("area_m2"),
        "centroid_x",
        "centroid_y",
        lon.alias("longitude"),
        lat.alias("latitude"),
    )


def export_suburbs_lonlat(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the suburbs in lon/lat as line-delimited GeoJSON and return the written vertices."""
    suburbs = read_table(spark, data_dir, "suburbs")
    shape = shapes.reproject(shapes.clean_shape("shape"), from_mercator)
    reprojected = suburbs.withColumn("shape", shape)
    features = reprojected.withColumn(
        "geometry", geojson.shape_to_multipolygon("shape")
    )
    with store.new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/suburbs_lonlat"
    ) as folder:
        geojson.write_feature_lines(
            features, ["suburb_id", "suburb_name", "district"], folder
        )

    written = geojson.read_feature_lines(spark, folder, {"suburb_id": "bigint"})
    rings = polygons.explode_rings(
        written.select("suburb_id", geojson.geometry_to_shape().alias("shape"))
    )
    return polygons.explode_vertices(rings).withColumnsRenamed(
        {"x": "longitude", "y": "latitude"}
    )


def requests_to_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the service region's requests to UTM metres, and back as a round-trip check."""
    requests = read_table(spark, data_dir, "service_requests").filter(
        SERVICE_REGION.contains()
    )
    round_trip_cols = ("longitude_back", "latitude_back")
    round_trip = from_utm(
        to_utm(requests, METRIC_SRID), METRIC_SRID, degrees=round_trip_cols
    )
    return round_trip.select(
        "notification_number", "easting", "northing", *round_trip_cols
    )


def clean_travel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the travel areas and return their vertices, flagging self-intersecting rings."""
    areas = polygons.repair_polygons(
        read_table(spark, data_dir, "travel_areas").select("area_id", "shape")
    )
    rings = store.materialise(polygons.explode_rings(areas).filter("size(ring) > 0"))
    ring_key = ["area_id", "polygon_no", "ring_no"]
    vertices = polygons.explode_vertices(
        polygons.flag_self_intersections(rings, ring_key)
    )
    return vertices.select(*ring_key, "vertex_no", "x", "y", "self_crossing")


def suburb_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each geolocated request's recorded suburb with the official polygon containing it."""
    suburbs = read_table(spark, data_dir, "suburbs")
    x, y = to_mercator(F.col("longitude"), F.col("latitude"))
    requests = read_table(spark, data_dir, "service_requests").filter(has_coordinates())
    points = requests.select(
        "notification_number", "official_suburb", x.alias("x"), y.alias("y")
    )

    label = F.nullif(normalise_name("official_suburb"), F.lit(""))
    match_status = (
        F.when(F.col("suburb_id").isNull(), "no_polygon")
        .when(label.isNull(), "unlabelled")
        .when(label == normalise_name("suburb_name"), "agrees")
        .otherwise("differs")
    )
    return (
        index_polygons(suburbs, "suburb_id")
        .locate(points, "x", "y")
        .join(suburbs.select("suburb_id", "suburb_name"), "suburb_id", "left")
        .select("notification_number", "official_suburb", "suburb_id", "suburb_name")
        .withColumn("verdict", match_status)
    )


def hex_suburb_overlay(
    spark: SparkSession, data_dir: str, min_overlap_m2: float = 1.0
) -> DataFrame:
    """Compute hexagon-suburb intersection areas, for apportioning hexagon metrics to suburbs."""
    hexagons = read_table(spark, data_dir, "hex_polygons")
    hexagons = hexagons.withColumn(
        "shape", shapes.reproject(F.col("shape"), to_mercator)
    )
    return (
        compute_overlap_areas(
            hexagons, "hex_index", read_table(spark, data_dir, "suburbs"), "suburb_id"
        )
        .filter(F.col("overlap") >= min_overlap_m2)
        .select(
            "hex_index",
            "suburb_id",
            F.col("overlap").alias("overlap_m2"),
            F.try_divide("overlap", "left_area").alias("hex_share"),
            F.try_divide("overlap", "right_area").alias("suburb_share"),
        )
    )


def boundary_change_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count total and open requests for each pair of current and proposed suburbs.

    Proposed boundaries are read from the Web Mercator Shapefiles in the source files. Corrupt
    archives are listed in ``unreadable_archives``. Counts are published as ``boundary_changes``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    records = shapefile.read_records(read_source_files(spark, data_dir, ".zip"))
    proposed = (
        files.quarantine_corrupt_files(records, f"{output_dir}/unreadable_archives")
        .filter(F.col("srid") == LAYER_SRIDS["suburbs"])
        .selectExpr(
            "struct(file_name, record_no) proposal",
            "attributes.OFC_SBRB_N name",
            "shape",
        )
    )
    suburbs = read_table(spark, data_dir, "suburbs")

    x, y = to_mercator(F.col("longitude"), F.col("latitude"))
    requests = read_table(spark, data_dir, "service_requests").filter(has_coordinates())
    sites = requests.groupBy(x.alias("x"), y.alias("y")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.isnull("completion_timestamp")).alias("open_requests"),
    )
    for layer, key in ((suburbs, "suburb_id"), (proposed, "proposal")):
        sites = index_polygons(layer, key).locate(store.materialise(sites), "x", "y")
    sum_exprs = (F.sum(name).alias(name) for name in ("requests", "open_requests"))
    pair_counts = sites.groupBy("suburb_id", "proposal").agg(*sum_exprs)
    with_names = null_safe_join(
        null_safe_join(pair_counts, suburbs.drop("shape"), ["suburb_id"]),
        proposed,
        ["proposal"],
    )
    columns = ("suburb_id", "suburb_name", "proposal.*", "name AS proposed_name")
    impact = with_names.selectExpr(*columns, "requests", "open_requests")
    return store.publish_table(impact, f"{output_dir}/boundary_changes")


def cover_suburbs_with_hexagons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resolutions: Sequence[int] = (8, 9, 10),
) -> DataFrame:
    """Publish the H3 cells whose centroids fall within a suburb (polyfill) as ``hex_cover``.

    No input hexagon file is needed. The layer is written as line-delimited GeoJSON. Returns the
    cells read back from the output, with their bounding boxes.
    """
    suburbs = read_table(spark, data_dir, "suburbs")
    tiles = store.materialise(_get_covering_tiles(suburbs))
    cells = reduce(DataFrame.union, (cells_in_tiles(tiles, res) for res in resolutions))
    mercator_cols = dict(zip("xy", to_mercator(F.col("longitude"), F.col("latitude"))))
    centroids = store.materialise(
        cells.filter(SERVICE_REGION.contains()).withColumns(mercator_cols)
    )
    features = (
        index_polygons(suburbs, "suburb_id")
        .within(centroids, "x", "y")
        .withColumnsRenamed({"longitude": "centroid_lon", "latitude": "centroid_lat"})
        .withColumns(
            {"index": cell_to_string("cell"), "resolution": get_cell_resolution("cell")}
        )
        .withColumn("geometry", geojson.polygon("shape"))
    )
    properties = {**geojson.HEX_PROPERTIES, "suburb_id": "bigint"}
    with store.new_version(
        spark, f"{resolve_output_folder(spark, output_dir)}/hex_cover"
    ) as folder:
        geojson.write_feature_lines(features, properties, folder)

    written = geojson.read_feature_lines(spark, folder, properties)
    return written.withColumn("shape", geojson.geometry_to_shape()).select(
        F.col("index").alias("hex_index"),
        "resolution",
        "suburb_id",
        "centroid_lat",
        "centroid_lon",
        *shapes.degree_bounds("shape"),
    )


def _get_covering_tiles(suburbs: DataFrame) -> DataFrame:
    """Return the tiles in the service region that intersect any suburb's bounding box."""
    west, south = from_mercator(F.col("min_x"), F.col("min_y"))
    east, north = from_mercator(F.col("max_x"), F.col("max_y"))
    bboxes = polygons.with_bounds(suburbs).filter(tiling.HAS_AREA)
    clipped = bboxes.select(
        F.greatest(west, F.lit(SERVICE_REGION.west)).alias("min_x"),
        F.greatest(south, F.lit(SERVICE_REGION.south)).alias("min_y"),
        F.least(east, F.lit(SERVICE_REGION.east)).alias("max_x"),
        F.least(north, F.lit(SERVICE_REGION.north)).alias("max_y"),
        F.lit(COVER_TILE_DEGREES).alias("tile_size"),
    )
    tiles = (
        tiling.cover(clipped.filter(tiling.HAS_AREA))
        .drop(*tiling.BOX_COLUMNS)
        .distinct()
    )
    # Repartition because each tile expands to about 1,000 rows, which the planner cannot estimate.
    return tiles.repartition(suburbs.sparkSession.sparkContext.defaultParallelism)
