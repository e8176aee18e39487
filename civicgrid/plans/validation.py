"""Validate the request table and reconcile it against the publisher's control copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.municipality import SERVICE_REGION
from civicgrid.operators import quality, reconcile
from civicgrid.operators.cells import coordinate_count
from civicgrid.sources.tables import read_table


def reconcile_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests with no full-row match in the control copy."""
    return reconcile.find_unmatched_rows(*_read_requests_and_copy(spark, data_dir))


def reconcile_requests_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose occurrence counts differ between the tables; empty if the tables match."""
    row_counts = reconcile.compare_row_counts(*_read_requests_and_copy(spark, data_dir))
    return row_counts.filter("left_count != right_count").withColumnsRenamed(
        {"left_count": "source_count", "right_count": "copy_count"}
    )


def request_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between requests and the control copy by column and mismatch type."""
    return reconcile.count_column_mismatches(
        *_read_requests_and_copy(spark, data_dir), "notification_number"
    )


def request_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's null, distinct, blank and padded counts and maximum string length."""
    return quality.profile_columns(read_table(spark, data_dir, "service_requests"))


def request_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate keys, timestamps and coordinates, returning one row per request and failed rule."""
    outside_region = (coordinate_count() == 2) & ~SERVICE_REGION.contains()
    rules = {
        "bad_number": ~F.col("notification_number").rlike(r"\A[0-9]{12}\z"),
        "no_creation_time": F.col("creation_timestamp").isNull(),
        "completed_before_created": F.col("completion_timestamp")
        < F.col("creation_timestamp"),
        "one_coordinate": coordinate_count() == 1,
        "outside_region": outside_region,
        "swapped_coordinates": outside_region
        & SERVICE_REGION.contains("latitude", "longitude"),
        "wrong_sign": outside_region
        & SERVICE_REGION.contains("longitude", -F.col("latitude")),
    }
    requests = read_table(spark, data_dir, "service_requests")
    return quality.find_rule_violations(requests, "notification_number", rules)


def _read_requests_and_copy(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("service_requests", "request_copy")
    ]
