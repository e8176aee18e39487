"""Compute travel times from suburb centroids using the road tables instead of a routing service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.functions.sphere import has_coordinates
from civicgrid.municipality import CATCHMENT_SUBURB
from civicgrid.operators.containment import index_polygons
from civicgrid.operators.relational import null_safe_join
from civicgrid.operators.roads import RoadNetwork
from civicgrid.plans.geography import suburb_centroids
from civicgrid.plans.indexing import hexagons
from civicgrid.sources.store import materialise
from civicgrid.sources.tables import read_table

ISOCHRONE_BREAKS_MINUTES = (0.0, 1.0, 2.0, 5.0)


def load_road_network(spark: SparkSession, data_dir: str) -> RoadNetwork:
    """Build the road network from the ``road_nodes`` and ``road_edges`` tables."""
    nodes = read_table(spark, data_dir, "road_nodes")
    return RoadNetwork(nodes, read_table(spark, data_dir, "road_edges"))


def snap_requests_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest road node in range, if any, and its distance per geolocated request."""
    requests = read_table(spark, data_dir, "service_requests").filter(has_coordinates())
    snapped = load_road_network(spark, data_dir).snap(requests)
    return snapped.select("notification_number", "node_id", "distance_m")


def road_reach(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Return the nodes reachable within ``seconds`` of each suburb centroid, with travel times."""
    roads, origins = _load_roads_and_origins(spark, data_dir)
    return roads.reach(origins, "suburb_id", seconds)


def road_catchment_requests(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Return the requests within a drive time of ``seconds`` from each suburb centroid."""
    roads, origins = _load_roads_and_origins(spark, data_dir)
    requests = read_table(spark, data_dir, "service_requests")
    reachable = roads.reached_points(requests, origins, "suburb_id", seconds)
    return reachable.select("suburb_id", "notification_number", "travel_seconds")


def road_subsample(
    spark: SparkSession,
    data_dir: str,
    suburb: str = CATCHMENT_SUBURB,
    seconds: int = 60,
) -> DataFrame:
    """Filter to requests within a drive time of ``seconds`` from the centroid of ``suburb``."""
    roads, origins = _load_roads_and_origins(spark, data_dir, suburb)
    return roads.catchment(
        read_table(spark, data_dir, "service_requests"), origins, seconds
    )


def catchment_method_agreement(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Count requests per suburb selected by only the travel area, only the road network, or both.

    ``agreement`` is the fraction selected by both methods. Check it before replacing the routing
    service with the road network. Requests are grouped by location so each is evaluated once.
    """
    roads, origins = _load_roads_and_origins(spark, data_dir)
    areas = read_table(spark, data_dir, "travel_areas").filter(
        F.col("isomax") <= seconds / 60
    )
    requests = read_table(spark, data_dir, "service_requests").filter(has_coordinates())
    locations = materialise(requests.groupBy("longitude", "latitude").count())
    group_columns = ["suburb_id", *locations.columns]

    area_matches = null_safe_join(
        index_polygons(areas, "area_id").pairs(locations), areas, ["area_id"], "inner"
    )
    road_matches = roads.reached_points(locations, origins, "suburb_id", seconds)
    counts = (
        area_matches.selectExpr(*group_columns, "true AS in_area")
        .union(road_matches.selectExpr(*group_columns, "false"))
        .groupBy(*group_columns)
        .agg(F.expr("any(in_area) AS area"), F.expr("any(NOT in_area) AS road"))
        .groupBy("suburb_id")
        .agg(
            F.expr("sum(count) FILTER (WHERE area AND road) AS in_both"),
            F.expr("sum(count) FILTER (WHERE NOT road) AS area_only"),
            F.expr("sum(count) FILTER (WHERE NOT area) AS road_only"),
        )
    )
    return (
        read_table(spark, data_dir, "suburbs")
        .select("suburb_id", "suburb_name")
        .join(
            areas.selectExpr("suburb_id", "true AS has_area").distinct(),
            "suburb_id",
            "left",
        )
        .join(
            origins.selectExpr("suburb_id", "true AS has_origin"), "suburb_id", "left"
        )
        .join(counts, "suburb_id", "left")
        .fillna(False)
        .fillna(0, counts.columns[1:])
        .withColumn(
            "agreement", F.expr("try_divide(in_both, in_both + area_only + road_only)")
        )
    )


def road_isochrone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hex cells in each suburb's one-, two- and five-minute isochrones."""
    roads, origins = _load_roads_and_origins(spark, data_dir)
    breaks = ISOCHRONE_BREAKS_MINUTES
    band_index = sum(
        (F.col("travel_seconds") > 60 * minutes).cast("int") for minutes in breaks[1:-1]
    )
    return (
        roads.reach(origins, "suburb_id", int(60 * breaks[-1]))
        .join(hexagons(spark, data_dir).within(roads.nodes), "node_id")
        .groupBy("suburb_id", "hex_index")
        .agg(
            F.min("travel_seconds").alias("travel_seconds"),
            F.count("*").alias("reached_nodes"),
        )
        .withColumn("isomin", F.get(F.lit(list(breaks)), band_index))
        .withColumn("isomax", F.get(F.lit(list(breaks)), band_index + 1))
    )


def road_travel_areas(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Derive ``travel_areas`` from the road network to replace the routing service's table."""
    roads, origins = _load_roads_and_origins(spark, data_dir)
    return roads.travel_areas(origins, "suburb_id", seconds).select(
        F.col("suburb_id").alias("area_id"),
        "suburb_id",
        F.lit(0.0).alias("isomin"),
        F.lit(seconds / 60).alias("isomax"),
        "shape",
    )


def isochrone_polygons(
    spark: SparkSession, data_dir: str, seconds: int = 60
) -> DataFrame:
    """Return each suburb's isochrone as a valid WKT polygon with its bounds and band in minutes."""
    areas = road_travel_areas(spark, data_dir, seconds).withColumns(
        shapes.bounds("shape")
    )
    return areas.withColumn("wkt", shapes.to_wkt("shape")).drop("area_id", "shape")


def nearest_centre_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build service areas by assigning each node to the nearest suburb centroid by travel time."""
    roads, origins = _load_roads_and_origins(spark, data_dir)
    return roads.nearest_origin(origins, "suburb_id")


def road_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road node's connected component. Small components limit travel areas."""
    return load_road_network(spark, data_dir).islands()


def _load_roads_and_origins(
    spark: SparkSession, data_dir: str, suburb: str | None = None
) -> tuple[RoadNetwork, DataFrame]:
    roads = load_road_network(spark, data_dir)
    centroids = suburb_centroids(spark, data_dir)
    if suburb is not None:
        centroids = centroids.filter(F.col("suburb_name") == suburb)
    return roads, roads.origins(centroids.select("suburb_id", "longitude", "latitude"))
