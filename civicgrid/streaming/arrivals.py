"""Streaming jobs that ingest, index, aggregate, monitor and publish incoming requests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.times import floor_hours, utc_date, weeks_since_epoch
from civicgrid.operators import privacy
from civicgrid.operators.cells import (
    assign_cells,
    failed_joins,
    build_failure_report,
    with_failure_rate,
)
from civicgrid.operators.containment import PolygonIndex
from civicgrid.sources import request_csv, store
from civicgrid.sources.files import NO_FILE_AGE_LIMIT_OPTIONS
from civicgrid.sources.keyed_table import KeyedTable
from civicgrid.streaming.runner import aggregate_incrementally, run_stream

log = logging.getLogger(__name__)

LOAD_REPORT_SCHEMA = (
    "file_name string, accepted bigint, rejected bigint, "
    "first_created timestamp, last_created timestamp"
)


def ingest_request_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = 1000,
    every: str | None = None,
) -> DataFrame:
    """Ingest each CSV file in ``input_dir`` exactly once into ``requests`` and ``rejected_lines``.

    Returns ``load_report``: accepted and rejected line counts and the creation time range per file.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.cached(
            request_csv.parse_lines(request_csv.add_line_numbers(batch_df))
        ) as parsed:
            accepted_timestamp = F.when(
                F.col("reason").isNull(), F.col("creation_timestamp")
            )
            report = parsed.groupBy("file_name").agg(
                F.count_if(F.col("reason").isNull()).alias("accepted"),
                F.count("reason").alias("rejected"),
                F.min(accepted_timestamp).alias("first_created"),
                F.max(accepted_timestamp).alias("last_created"),
            )
            outputs = {
                "requests": request_csv.accepted(parsed),
                "rejected_lines": request_csv.rejected(parsed),
                "load_report": report,
            }
            for name, df in outputs.items():
                store.append_batch(df, f"{output_dir}/{name}", batch_id)

    path = f"{output_dir}/load_report"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    run_stream(
        request_csv.with_source_metadata(reader.text(input_dir)),
        ingest_batch,
        path,
        every,
    )
    return store.read_batches(spark, path, LOAD_REPORT_SCHEMA)


def index_requests(
    requests: DataFrame,
    hexagons: PolygonIndex,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Append requests with their hexagon to ``indexed_arrivals``; quarantine the failed joins."""
    path, hexagons = f"{output_dir}/indexed_arrivals", hexagons.stored()

    def index_batch(batch_df: DataFrame, batch_id: int) -> None:
        indexed = store.append_batch(assign_cells(batch_df, hexagons), path, batch_id)
        store.append_batch(
            failed_joins(indexed), f"{output_dir}/failed_arrivals", batch_id
        )

    run_stream(requests, index_batch, path, every)
    return store.read_batches(
        requests.sparkSession, path, assign_cells(requests, hexagons).schema
    )


def count_by_hexagon(
    requests: DataFrame,
    hexagons: PolygonIndex,
    output_dir: str,
    hours: int = 6,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``period_counts``: request count and latest creation time per hexagon and period."""
    hexagons, keys = hexagons.stored(), [hexagons.key, "period_start"]

    def merge_counts(counts: DataFrame) -> DataFrame:
        agg_exprs = F.sum("requests").alias("requests"), F.max("last_created").alias(
            "last_created"
        )
        return counts.groupBy(*keys).agg(*agg_exprs)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        unit_counts = hexagons.within(
            batch_df.dropna(subset=["creation_timestamp"])
        ).select(
            hexagons.key,
            floor_hours("creation_timestamp", hours).alias("period_start"),
            F.lit(1).alias("requests"),
            F.col("creation_timestamp").alias("last_created"),
        )
        return merge_counts(unit_counts)

    path = f"{output_dir}/period_counts"
    schema = aggregate_batch(requests).schema
    table = KeyedTable(
        requests.sparkSession, path, keys, schema, weeks_since_epoch("period_start")
    )
    return aggregate_incrementally(
        requests, aggregate_batch, merge_counts, table, every
    )


def monitor_join_failures(
    requests: DataFrame,
    hexagons: PolygonIndex,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``daily_join_failures`` and log an error for each updated day over the threshold."""
    hexagons, keys = hexagons.stored(), ["creation_date"]

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        day = utc_date("creation_timestamp").alias("creation_date")
        report = build_failure_report(
            hexagons.locate(batch_df), F.col(hexagons.key).isNotNull(), [day]
        )
        return report.withColumnRenamed("total", "requests").drop(
            "no_location", "one_coordinate"
        )

    def merge_counts(daily_counts: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum(name).alias(name) for name in ("requests", "eligible", "failed")
        )
        return with_failure_rate(daily_counts.groupBy(*keys).agg(*agg_exprs))

    def log_breaches(changed_rows: DataFrame) -> None:
        breaches = changed_rows.filter("breached").selectExpr(
            "string(creation_date)", "failure_rate"
        )
        for day, rate in breaches.coalesce(1).toLocalIterator():
            log.error("Too many failed joins on %s: %.5f", day, rate)

    path = f"{output_dir}/daily_join_failures"
    schema = aggregate_batch(requests).schema
    table = KeyedTable(
        requests.sparkSession, path, keys, schema, F.year("creation_date")
    )
    return aggregate_incrementally(
        requests, aggregate_batch, merge_counts, table, every, log_breaches
    )


def extend_release(
    requests: DataFrame,
    catchment: PolygonIndex,
    mean_wind: DataFrame,
    output_dir: str,
    every: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Append the anonymised requests inside ``catchment`` to ``running_release``.

    If provided, ``secret`` is the pseudonymisation key and must stay the same across restarts.
    """
    spark = requests.sparkSession
    path = f"{output_dir}/running_release"
    catchment, mean_wind = catchment.stored(), store.materialise(mean_wind)

    def anonymise(batch_df: DataFrame) -> DataFrame:
        return privacy.release(privacy.anonymise_requests(batch_df, secret), mean_wind)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append_batch(anonymise(catchment.within(batch_df)), path, batch_id)

    run_stream(requests.filter(catchment.in_extent()), publish_batch, path, every)
    return store.read_batches(spark, path, anonymise(requests).schema)
