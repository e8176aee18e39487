"""Schemas and readers for the input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.shapes import SHAPE_TYPE
from civicgrid.sources.files import NO_FILE_AGE_LIMIT_OPTIONS

REQUEST_TYPES = {
    "notification_number": "string",
    "reference_number": "double",
    "creation_timestamp": "timestamp",
    "completion_timestamp": "timestamp",
    "directorate": "string",
    "department": "string",
    "branch": "string",
    "section": "string",
    "code_group": "string",
    "code": "string",
    "cause_code_group": "string",
    "cause_code": "string",
    "official_suburb": "string",
    "latitude": "double",
    "longitude": "double",
}
REQUEST_COLUMNS = tuple(REQUEST_TYPES)
REQUEST_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REQUEST_TYPES.items()
)

# Sort key for the versions of a request; the greatest is the latest.
VERSION_ORDER = ("changed_at", "update_id")

SCHEMAS = {
    "service_requests": REQUEST_SCHEMA,
    "request_copy": REQUEST_SCHEMA,
    "request_updates": f"update_id bigint, changed_at timestamp, {REQUEST_SCHEMA}",
    "request_lines": "file_name string, line_no bigint, line_text string",
    "hex_documents": "file_name string, geojson string",
    "hex_polygons": (
        f"hex_index string, centroid_lat double, centroid_lon double, shape {SHAPE_TYPE}"
    ),
    "suburbs": f"suburb_id bigint, suburb_name string, district string, shape {SHAPE_TYPE}",
    "travel_areas": (
        f"area_id bigint, suburb_id bigint, isomin double, isomax double, shape {SHAPE_TYPE}"
    ),
    "road_nodes": "node_id bigint, latitude double, longitude double",
    "road_edges": (
        "edge_id bigint, from_node bigint, to_node bigint, road_class string, travel_seconds bigint"
    ),
    "wind_sheets": "sheet_name string, row_no bigint, cells array<string>",
    "source_files": "file_name string, file_bytes binary",
}


def request_number_prefix() -> Column:
    """Drop the request number's last six digits. Requests close in time share this prefix."""
    return F.expr("left(notification_number, length(notification_number) - 6)")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_control_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of ``request_copy``, which may include the publisher's own cell index."""
    return spark.read.parquet(f"{data_dir}/request_copy.parquet")


def read_source_files(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    """Read the ``source_files`` rows whose file name ends with ``suffix``."""
    return read_table(spark, data_dir, "source_files").filter(
        F.col("file_name").endswith(suffix)
    )


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.options(**NO_FILE_AGE_LIMIT_OPTIONS).parquet(folder)
