"""Publish multi-suburb releases and refresh the catchment release."""

import logging
from collections.abc import Mapping
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.pseudonyms import hmac_pseudonym
from civicgrid.municipality import (
    CATCHMENT_STATION,
    CATCHMENT_SUBURB,
    RELEASE_PERIOD_HOURS,
)
from civicgrid.operators import privacy, sheets
from civicgrid.operators.containment import index_polygons
from civicgrid.operators.readings import join_by_period, resample
from civicgrid.operators.reconcile import compare_row_counts
from civicgrid.operators.relational import null_safe_join
from civicgrid.plans import indexing, ingest
from civicgrid.plans.catchment import catchment_areas
from civicgrid.plans.release import DEMO_SECRET, warn_if_demo_secret
from civicgrid.plans.wind import station_readings
from civicgrid.session import resolve_output_folder, timed
from civicgrid.sources import files, ods, store
from civicgrid.sources.tables import read_source_files, read_table

log = logging.getLogger(__name__)

KEY = "notification_number"

# Absolute tolerance for comparing floating-point values between release versions.
NUMBER_TOLERANCE = 1e-9


@timed("Releasing the chosen suburbs")
def release_chosen_suburbs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stations: Mapping[str, str] | None = None,
    secret: str = DEMO_SECRET,
) -> DataFrame:
    """Index requests and publish a pseudonymised release of each suburb's one-minute catchment.

    ``stations`` maps the selected suburb names to their wind stations; by default, each station
    maps to the suburb with the same name. ``suburb_releases`` is partitioned by suburb. The
    original rows, with their H3 cell and hourly wind, are written to ``private_subsamples``.
    Returns each private row joined to its released row.
    """
    warn_if_demo_secret(secret)
    output_dir = resolve_output_folder(spark, output_dir)
    suburb_col = "suburb_name"
    indexed = indexing.publish_indexed(
        indexing.indexed_requests(spark, data_dir), output_dir
    )
    sheet_cells = read_table(spark, data_dir, "wind_sheets")
    readings = store.materialise(
        sheets.parse_sheet_readings(
            sheet_cells, sheets.detect_station_layouts(sheet_cells)
        )
    )
    if stations:
        suburb_stations = spark.createDataFrame(
            pa.table({suburb_col: [*stations], "station": [*stations.values()]})
        )
    else:
        suburb_stations = readings.select(
            F.col("station").alias(suburb_col), "station"
        ).distinct()

    suburbs = (
        read_table(spark, data_dir, "suburbs")
        .select("suburb_id", suburb_col)
        .join(suburb_stations, suburb_col)
    )
    one_minute_areas = read_table(spark, data_dir, "travel_areas").filter("isomax <= 1")
    areas = store.materialise(one_minute_areas.join(suburbs, "suburb_id"))
    area_requests = index_polygons(areas, "area_id").pairs(indexed)
    sample = null_safe_join(
        area_requests,
        areas.select("area_id", suburb_col, "station"),
        ["area_id"],
        "inner",
    )
    sample = sample.drop("area_id").dropDuplicates([suburb_col, KEY])

    hourly_wind = sheets.deduplicate_readings(readings).drop(*sheets.SHEET_ORDER)
    with_wind = join_by_period(
        sample, hourly_wind, "creation_timestamp", by=["station"]
    )
    private = _publish_partitioned(
        with_wind, suburb_col, f"{output_dir}/private_subsamples"
    )
    mean_wind = resample(readings, RELEASE_PERIOD_HOURS, ["station"])
    anonymised = privacy.anonymise_requests(
        private, secret, keep=[suburb_col, "station"]
    )
    release_rows = privacy.release(
        anonymised, mean_wind, ["station"], keep=[suburb_col]
    )
    released = _publish_partitioned(
        release_rows, suburb_col, f"{output_dir}/suburb_releases"
    )

    private_rows = private.select(
        suburb_col,
        KEY,
        "h3_level8_index",
        F.col("wind_dir_deg").alias("hourly_dir_deg"),
        F.col("wind_speed_m_sec").alias("hourly_speed_m_sec"),
        hmac_pseudonym(spark, F.col(KEY), secret).alias("pseudonym"),
    )
    public_rows = released.withColumnRenamed("hash_id", "pseudonym")
    return private_rows.join(public_rows, [suburb_col, "pseudonym"]).select(
        *private_rows.columns,
        "creation_timestamp_6h",
        "duration_to_completion_hours",
        "longitude",
        "latitude",
        "wind_speed_m_sec",
        "wind_dir_deg",
    )


@timed("Refreshing the release")
def refresh_published_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suburb: str = CATCHMENT_SUBURB,
    station: str = CATCHMENT_STATION,
    secret: str | None = None,
) -> DataFrame:
    """Rebuild ``release`` to include the request updates and the wind workbooks.

    Publishes and returns ``release_changes``: the rows ``added``, ``revised`` or ``withdrawn``
    relative to the release built from the original export. Workbook readings are filtered to the
    station whose name equals ``suburb``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    areas = catchment_areas(spark, data_dir, suburb).stored()

    def build_release(requests: DataFrame, *wind_dfs: DataFrame) -> DataFrame:
        wind = reduce(
            DataFrame.union,
            (df.select("date_time", *sheets.WIND_COLUMNS) for df in wind_dfs),
        )
        anonymised = privacy.anonymise_requests(
            areas.within(requests), secret, keep=[KEY]
        )
        return privacy.release(
            anonymised, resample(wind, RELEASE_PERIOD_HOURS), keep=[KEY]
        )

    workbooks = ods.read_first_sheets(read_source_files(spark, data_dir, ".ods"))
    valid_workbooks = files.quarantine_corrupt_files(
        workbooks, f"{output_dir}/unreadable_workbooks"
    )
    workbook_wind = ingest.workbook_readings(valid_workbooks).filter(
        F.col("station") == suburb
    )
    baseline_wind = store.materialise(station_readings(spark, data_dir, station))
    old = build_release(read_table(spark, data_dir, "service_requests"), baseline_wind)
    updated_requests = ingest.upsert_request_updates(spark, data_dir, output_dir)
    new = store.materialise(
        build_release(updated_requests, baseline_wind, workbook_wind)
    )

    changes = store.publish_table(
        _get_changed_rows(old, new), f"{output_dir}/release_changes"
    )
    path = f"{output_dir}/release"
    release_rows = new.drop(KEY)
    if store.versions(spark, path) and _have_same_rows(
        store.read_published_table(spark, path), release_rows
    ):
        log.info("The release is already up to date")
    else:
        store.publish_table(release_rows, path)
    return changes


def _publish_partitioned(df: DataFrame, partition_col: str, path: str) -> DataFrame:
    return store.publish_table(
        df.hint("rebalance", partition_col), path, [partition_col]
    )


def _have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    return compare_row_counts(left, right).filter("left_count != right_count").isEmpty()


def _get_changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the new row for each added or revised request, and the old row if withdrawn."""

    def is_unchanged(col_name: str, dtype: str) -> Column:
        before = F.col(f"old.{col_name}")
        after = F.col(f"new.{col_name}")
        within_tolerance = (
            F.abs(before - after) <= NUMBER_TOLERANCE
            if dtype == "double"
            else F.lit(None)
        )
        return before.eqNullSafe(after) | within_tolerance.eqNullSafe(True)

    row = F.struct(*privacy.RELEASE_COLUMNS)
    joined = old.select(KEY, row.alias("old")).join(
        new.select(KEY, row.alias("new")), KEY, "full"
    )
    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "withdrawn")
        .when(
            ~reduce(and_, (is_unchanged(*field) for field in new.drop(KEY).dtypes)),
            "revised",
        )
    )
    changes = joined.select(
        change_kind.alias("change_kind"), F.coalesce("new", "old").alias("row")
    )
    return changes.filter("change_kind IS NOT NULL").select("change_kind", "row.*")
