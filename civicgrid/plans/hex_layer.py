"""Extract hexagons from mixed-resolution GeoJSON and validate them against the trusted layer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.functions.cell_ids import (
    get_cell_ancestor,
    get_cell_resolution,
    cell_to_string,
    parse_cell,
)
from civicgrid.municipality import HEX_RESOLUTION
from civicgrid.operators.reconcile import compare_keys, vertices_match
from civicgrid.operators.relational import with_columns_evaluated_once
from civicgrid.session import timed
from civicgrid.sources import files, geojson, store
from civicgrid.sources.tables import read_table

log = logging.getLogger(__name__)

UNREADABLE = "unreadable_documents"


@timed("Extracting the hexagon layer")
def extract_layer(
    documents: DataFrame,
    trusted: DataFrame,
    output_dir: str,
    resolution: int = HEX_RESOLUTION,
) -> DataFrame:
    """Write the features of one resolution to ``hex_layer`` as line-delimited GeoJSON.

    Logs whether their keys match the ``trusted`` layer's, and returns one row per written feature
    with its properties, geometry type, vertex count and an ``in_trusted`` flag.
    """
    spark = documents.sparkSession
    features = geojson.explode_features(documents, geojson.HEX_PROPERTIES)
    filtered = features.filter(f"resolution = {resolution} OR problem IS NOT NULL")
    properties = {"file_name": "string", **geojson.HEX_PROPERTIES}

    with store.new_version(spark, f"{output_dir}/hex_layer") as folder, store.cached(
        filtered
    ):
        files.report_corrupt_files(
            files.get_corrupt_files(filtered), f"{output_dir}/{UNREADABLE}"
        )
        geojson.write_feature_lines(
            files.filter_decoded_records(filtered), properties, folder
        )
        written = geojson.read_feature_lines(spark, folder, properties)
        written = written.withColumnRenamed("index", "hex_index")
        key_comparison = compare_keys(written, trusted, "hex_index").first()
        log.log(
            logging.INFO if key_comparison.is_match else logging.WARNING,
            "Hexagon keys match: %s (%d only extracted, %d only in the trusted layer)",
            key_comparison.is_match,
            key_comparison.left_only,
            key_comparison.right_only,
        )

    trusted_keys = trusted.select("hex_index", F.lit(True).alias("in_trusted"))
    return (
        written.withColumn("shape", geojson.geometry_to_shape())
        .withColumn("geometry_type", geojson.geometry_type())
        .withColumn("vertex_count", F.size(shapes.vertices("shape")))
        .join(trusted_keys, "hex_index", "left")
        .select(
            "file_name",
            "hex_index",
            "centroid_lat",
            "centroid_lon",
            "resolution",
            "geometry_type",
            "vertex_count",
            F.col("in_trusted").isNotNull().alias("in_trusted"),
        )
    )


def load_features(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write all features to ``hex_features``, partitioned by resolution for partition pruning.

    Returns each feature's key, resolution, polygon and vertex counts, and bounding box.
    """
    features = (
        _parse_hex_features(documents)
        .withColumn("shape", geojson.geometry_to_shape())
        .drop("geometry")
    )
    with store.cached(features):
        files.report_corrupt_files(
            files.get_corrupt_files(features), f"{output_dir}/{UNREADABLE}"
        )
        decoded = files.filter_decoded_records(features)
        stored = store.publish_table(
            decoded, f"{output_dir}/hex_features", ["resolution"]
        )
    return stored.select(
        "file_name",
        "feature_no",
        "hex_index",
        "resolution",
        F.size("shape").alias("polygon_count"),
        F.size(shapes.vertices("shape")).alias("vertex_count"),
        *shapes.degree_bounds("shape"),
    )


def reconcile_hex_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary comparing the extracted and trusted hexagon keys."""
    trusted = read_table(spark, data_dir, "hex_polygons")
    return compare_keys(_extract_hexagons(spark, data_dir), trusted, "hex_index").toDF(
        "extracted_rows", "trusted_rows", "extracted_only", "trusted_only", "is_match"
    )


def reconcile_hex_geometry(
    spark: SparkSession, data_dir: str, tolerance_deg: float = 1e-6
) -> DataFrame:
    """Return extracted hexagons that match a trusted key but have missing or different geometry."""
    trusted = read_table(spark, data_dir, "hex_polygons")
    trusted = trusted.withColumn("shape", shapes.clean_shape("shape"))
    extracted = _extract_hexagons(spark, data_dir).withColumn(
        "shape", geojson.geometry_to_shape()
    )
    joined = extracted.select(
        "file_name", "hex_index", shapes.vertices("shape").alias("own")
    ).join(
        trusted.select("hex_index", shapes.vertices("shape").alias("trusted")),
        "hex_index",
    )
    mismatch_reason = F.when(F.size("own") == 0, "no_geometry").when(
        ~vertices_match("own", "trusted", tolerance_deg), "different_outline"
    )
    return joined.select(
        "file_name", "hex_index", mismatch_reason.alias("problem")
    ).dropna()


def hex_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each resolution-8 or -9 cell is in the files, and count its children there."""
    features = _parse_hex_features(read_table(spark, data_dir, "hex_documents")).select(
        "hex_index"
    )
    cells = with_columns_evaluated_once(
        features.distinct(), cell=parse_cell(F.col("hex_index"))
    )
    cell_and_parent = F.posexplode(
        F.array("cell", get_cell_ancestor(F.col("cell"), 1))
    ).alias("is_child", "cell")
    return (
        cells.filter(get_cell_resolution("cell").between(8, 10))
        .select(cell_and_parent)
        .filter(get_cell_resolution("cell").between(8, 9))
        .groupBy(
            cell_to_string("cell").alias("hex_index"),
            get_cell_resolution("cell").alias("resolution"),
        )
        .agg(
            F.expr("min(is_child) = 0 AS listed"),
            F.expr("int(sum(is_child)) AS children"),
        )
    )


def _parse_hex_features(documents: DataFrame) -> DataFrame:
    features = geojson.explode_features(documents, geojson.HEX_PROPERTIES)
    return features.withColumnRenamed("index", "hex_index")


def _extract_hexagons(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _parse_hex_features(read_table(spark, data_dir, "hex_documents"))
    return features.filter(F.col("resolution") == HEX_RESOLUTION)
