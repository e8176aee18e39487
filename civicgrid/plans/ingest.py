"""Ingest service requests, suburb boundaries and wind workbooks into tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.municipality import WIND_CLOCK_ZONE
from civicgrid.operators import sheets
from civicgrid.operators.reconcile import normalise_non_finite
from civicgrid.operators.relational import get_latest_rows
from civicgrid.session import resolve_output_folder
from civicgrid.sources import ods, request_csv, shapefile, store
from civicgrid.sources.files import load_new_files
from civicgrid.sources.keyed_table import KeyedTable
from civicgrid.sources.tables import (
    REQUEST_COLUMNS,
    SCHEMAS,
    VERSION_ORDER,
    request_number_prefix,
    read_table,
)

log = logging.getLogger(__name__)


def load_request_csv(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Load a folder of CSV files into ``requests``, writing invalid lines to ``rejected_lines``."""
    with store.cached(
        request_csv.parse_lines(request_csv.read_lines(spark, folder))
    ) as parsed:
        rejected = store.publish_table(
            request_csv.rejected(parsed), f"{output_dir}/rejected_lines"
        )
        log.info("%d lines of %s were rejected", rejected.count(), folder)
        return store.publish_table(
            request_csv.accepted(parsed), f"{output_dir}/requests"
        )


def request_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected CSV lines with their file, line number and reason, for the supplier."""
    lines = read_table(spark, data_dir, "request_lines")
    return request_csv.rejected(request_csv.parse_lines(lines))


def load_suburb_archives(
    spark: SparkSession, folder: str, output_dir: str
) -> DataFrame:
    """Incrementally load a folder's zipped Shapefiles into ``suburb_boundaries``.

    Returns each stored record's attributes, ring counts, area and bounding box.
    """

    def to_boundaries(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "file_name",
            "record_no",
            "try_cast(try_cast(attributes.OBJECTID AS decimal(19)) AS bigint) AS object_id",
            "attributes.OFC_SBRB_N AS suburb_name",
            "attributes.DISTRICT AS district",
            "attributes.STATUS AS status",
            "srid",
            "shell_count",
            "hole_count",
            "size(flatten(flatten(shape))) AS vertex_count",
            "area AS area_m2",
            "shape",
        )

    path = f"{output_dir}/suburb_boundaries"
    stored = load_new_files(
        spark, folder, "*.zip", shapefile.read_records, to_boundaries, path
    )
    return stored.withColumns(shapes.bounds("shape")).drop("shape")


def load_wind_workbooks(
    spark: SparkSession, folder: str, output_dir: str, zone: str = WIND_CLOCK_ZONE
) -> DataFrame:
    """Incrementally load ODS workbooks into ``workbook_readings`` and return the table."""
    path = f"{output_dir}/workbook_readings"
    transform = partial(workbook_readings, zone=zone)
    return load_new_files(
        spark, folder, "*.ods", ods.read_first_sheets, transform, path
    )


def workbook_readings(rows: DataFrame, zone: str = WIND_CLOCK_ZONE) -> DataFrame:
    """Parse decoded workbook rows into typed readings for every station."""
    rows = rows.withColumnRenamed("file_name", "sheet_name")
    return sheets.parse_sheet_readings(
        rows, sheets.detect_station_layouts(rows), zone
    ).selectExpr(
        "sheet_name AS file_name",
        "row_no",
        "station",
        "date_time",
        *sheets.WIND_COLUMNS,
    )


class RequestStore:
    """Current-state table of requests: an initial export with update batches upserted into it.

    Only new requests and newer versions are written, so applying batches is idempotent and
    order-independent. Reads are pruned to the request number prefixes present in the batch.
    """

    def __init__(self, export: DataFrame, path: str):
        """Open the table at ``path``, initialising it from ``export`` if it is new."""
        schema = f"{SCHEMAS['request_updates']}, outcome string"
        key = ["notification_number"]
        self._table = KeyedTable(
            export.sparkSession, path, key, schema, request_number_prefix()
        )
        null_version = ("bigint(NULL) AS update_id", "timestamp(NULL) AS changed_at")
        initial_rows = export.selectExpr(
            *null_version, *REQUEST_COLUMNS, "'unchanged' AS outcome"
        )
        self._table.upsert(initial_rows, version=0)

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of full-row updates."""
        key = "notification_number"
        version = F.struct(*VERSION_ORDER)
        content = F.struct(*normalise_non_finite(updates.select(*REQUEST_COLUMNS)))

        latest = store.materialise(get_latest_rows(updates, [key], VERSION_ORDER))
        previously_updated = self._table.read(near=latest).dropna(subset=["update_id"])
        stored_versions = previously_updated.select(key, version.alias("_held"))
        exported = self._table.read(before=1, near=latest).join(
            latest, key, "left_semi"
        )
        outcome = (
            F.when(F.col("_exported").isNull(), "inserted")
            .when(F.col("_exported") == content, "unchanged")
            .otherwise("updated")
        )
        changes = (
            latest.join(stored_versions, key, "left")
            .filter(F.col("_held").isNull() | (version > F.col("_held")))
            .join(exported.select(key, content.alias("_exported")), key, "left")
            .select(
                "update_id", "changed_at", *REQUEST_COLUMNS, outcome.alias("outcome")
            )
        )
        self._table.upsert(changes, self._table.next_version())

    def current(self) -> DataFrame:
        """Return all requests with ``outcome`` vs. the export: inserted, updated or unchanged."""
        return self._table.read().select(*REQUEST_COLUMNS, "outcome")


def upsert_request_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the updates into ``merged_requests``, keeping each request's latest version."""
    path = f"{resolve_output_folder(spark, output_dir)}/merged_requests"
    request_store = RequestStore(read_table(spark, data_dir, "service_requests"), path)
    request_store.apply(read_table(spark, data_dir, "request_updates"))
    return request_store.current()
