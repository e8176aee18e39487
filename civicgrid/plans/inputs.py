"""Build the input tables of a data folder from the published source files.

Unreadable files and records are logged in ``<table>_rejects``, next to the table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.plans.roads import road_travel_areas
from civicgrid.sources import files, geojson, ods, request_csv, shapefile, store
from civicgrid.sources.tables import REQUEST_COLUMNS, REQUEST_SCHEMA

log = logging.getLogger(__name__)


def _read_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    parsed = request_csv.parse_lines(request_csv.read_lines(spark, folder))
    problem_expr = "reason || ' in line ' || line_no AS problem"
    return parsed.selectExpr(*REQUEST_COLUMNS, "file_name", problem_expr)


def _read_request_copy(spark: SparkSession, folder: str) -> DataFrame:
    return request_csv.read_export(
        spark, folder, f"{REQUEST_SCHEMA}, h3_level8_index string", "NA"
    )


def _read_hex_polygons(spark: SparkSession, folder: str) -> DataFrame:
    documents = geojson.read_documents(spark, folder)
    return geojson.explode_features(documents, geojson.HEX_PROPERTIES).select(
        F.col("index").alias("hex_index"),
        "centroid_lat",
        "centroid_lon",
        geojson.geometry_to_shape().alias("shape"),
        "file_name",
        F.coalesce("problem", F.when(F.isnull("index"), "feature without index")).alias(
            "problem"
        ),
    )


def _read_suburbs(spark: SparkSession, folder: str) -> DataFrame:
    return shapefile.read_records(files.read_folder(spark, folder, "*.zip")).selectExpr(
        "xxhash64(file_name, record_no) AS suburb_id",
        "attributes.OFC_SBRB_N AS suburb_name",
        "attributes.DISTRICT AS district",
        "shape",
        "file_name",
        "coalesce(problem, IF(srid IS NULL, 'not in Web Mercator', NULL)) AS problem",
    )


def _read_wind_sheets(spark: SparkSession, folder: str) -> DataFrame:
    rows = ods.read_first_sheets(files.read_folder(spark, folder, "*.ods"))
    return rows.selectExpr("file_name AS sheet_name", "*")


READERS = {
    "service_requests": _read_service_requests,
    "request_copy": _read_request_copy,
    "hex_documents": geojson.read_documents,
    "hex_polygons": _read_hex_polygons,
    "suburbs": _read_suburbs,
    "wind_sheets": _read_wind_sheets,
    "travel_areas": road_travel_areas,
}


def import_table(
    spark: SparkSession, name: str, folder: str, data_dir: str
) -> DataFrame:
    """Create the input table ``name``, which must not exist yet, from the files in ``folder``.

    Requests are read from CSV, their control copy from indexed CSV, hexagons from GeoJSON, suburbs
    from zipped Shapefiles and wind from ODS workbooks. Travel areas are derived from the suburb and
    road tables, so their ``folder`` is a data folder.
    """
    df = READERS[name](spark, folder)
    path = f"{data_dir}/{name}.parquet"
    if "problem" not in df.columns:
        return store.write_parquet(df, path)
    with store.cached(df):
        table = store.write_parquet(
            files.filter_decoded_records(df).drop("file_name"), path
        )
        if reject_count := store.publish_table(
            files.get_corrupt_files(df), f"{data_dir}/{name}_rejects"
        ).count():
            log.warning(
                "%d file(s) or record(s) were left out of %s", reject_count, name
            )
    return table
