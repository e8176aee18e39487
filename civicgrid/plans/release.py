"""Anonymised request releases, the individual anonymisation steps, and disclosure risk audits.

Releases use the backward-compatible eight-digit pseudonyms, or HMAC ones if given a ``secret``.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicgrid.functions.pseudonyms import compatible_pseudonym, hmac_pseudonym
from civicgrid.functions.times import HOUR_SECONDS, floor_hours, utc_date
from civicgrid.municipality import (
    CATCHMENT_STATION,
    CATCHMENT_SUBURB,
    METRIC_SRID,
    RELEASE_GRID_METRES,
    RELEASE_PERIOD_HOURS,
    SERVICE_REGION,
)
from civicgrid.operators import privacy
from civicgrid.operators.readings import resample
from civicgrid.operators.utm import to_utm
from civicgrid.plans.catchment import catchment_subsample
from civicgrid.plans.geography import suburb_centroids
from civicgrid.plans.roads import road_subsample
from civicgrid.plans.wind import station_readings, wind_readings, with_nearest_station
from civicgrid.session import resolve_output_folder, timed
from civicgrid.sources import store
from civicgrid.sources.tables import read_table

log = logging.getLogger(__name__)

# Public placeholder for trying out the keyed jobs. It provides no security.
DEMO_SECRET = "demo-secret"

ADAPTIVE_GRID_METRES = (500, 1000, 2000, 4000, 8000)
LUMPED_COLUMNS = tuple(
    name for name in privacy.RELEASED_LABELS if name != "official_suburb"
)


def warn_if_demo_secret(secret: str) -> None:
    """Log a warning if a job is using the placeholder secret."""
    if secret == DEMO_SECRET:
        log.warning("No secret was given, so anyone can recompute these pseudonyms")


def station_mean_wind(
    spark: SparkSession, data_dir: str, station: str = CATCHMENT_STATION
) -> DataFrame:
    """Resample one station's wind readings to the six-hour means used in catchment releases."""
    return resample(station_readings(spark, data_dir, station), RELEASE_PERIOD_HOURS)


@timed("Releasing the catchment's requests")
def release_catchment_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suburb: str = CATCHMENT_SUBURB,
    station: str = CATCHMENT_STATION,
    secret: str | None = None,
) -> DataFrame:
    """Publish ``release``: the anonymised requests in a suburb's one-minute travel area."""
    anonymised = privacy.anonymise_requests(
        catchment_subsample(spark, data_dir, suburb), secret
    )
    released = privacy.release(anonymised, station_mean_wind(spark, data_dir, station))
    return store.publish_table(
        released, f"{resolve_output_folder(spark, output_dir)}/release"
    )


def release_road_catchment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suburb: str = CATCHMENT_SUBURB,
    station: str = CATCHMENT_STATION,
    secret: str | None = None,
) -> DataFrame:
    """Publish ``road_release``: a catchment release for a one-minute drive on the road network."""
    anonymised = privacy.anonymise_requests(
        road_subsample(spark, data_dir, suburb), secret
    )
    released = privacy.release(anonymised, station_mean_wind(spark, data_dir, station))
    return store.publish_table(
        released, f"{resolve_output_folder(spark, output_dir)}/road_release"
    )


def release_all_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish ``full_release``: every request anonymised, with the nearest station's mean wind.

    The station is chosen from the generalised location, so wind data cannot leak a finer location.
    """
    mean_wind = resample(
        wind_readings(spark, data_dir), RELEASE_PERIOD_HOURS, ["station"]
    )
    mean_wind = store.materialise(mean_wind)
    anonymised = privacy.anonymise_requests(
        read_table(spark, data_dir, "service_requests"), secret
    )
    with_station = with_nearest_station(
        anonymised, mean_wind, suburb_centroids(spark, data_dir)
    )
    released = privacy.release(with_station, mean_wind, ["station"])
    return store.publish_table(
        released, f"{resolve_output_folder(spark, output_dir)}/full_release"
    )


def pseudonymise_compatible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the private lookup of request number to published pseudonym, with collision counts."""
    number = F.col("notification_number")
    hashed = read_table(spark, data_dir, "service_requests").select(
        number, compatible_pseudonym(number).alias("hash_id")
    )
    # Numbers are unique, so only hash collisions share a partition. Null hashes each get their own.
    window = Window.partitionBy("hash_id", F.when(F.col("hash_id").isNull(), number))
    return hashed.withColumn("shared_by", F.nullifzero(F.count("hash_id").over(window)))


def pseudonymise_keyed(
    spark: SparkSession, data_dir: str, secret: str = DEMO_SECRET
) -> DataFrame:
    """Map request numbers in the export and updates to HMAC pseudonyms keyed by ``secret``."""
    warn_if_demo_secret(secret)
    exported, updated = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("source_table"), "notification_number"
        )
        for name in ("service_requests", "request_updates")
    )
    pseudonym = hmac_pseudonym(spark, F.col("notification_number"), secret)
    return exported.union(updated.distinct()).withColumn("pseudonym", pseudonym)


def generalise_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each request's location to the nearest node of the 500 m grid."""
    snapped = privacy.generalise_location(
        read_table(spark, data_dir, "service_requests")
    )
    return snapped.select(
        "notification_number", "grid_easting", "grid_northing", "longitude", "latitude"
    )


def lump_rare_categories(
    spark: SparkSession, data_dir: str, min_count: int = 40
) -> DataFrame:
    """Replace rare request labels with "Other" to reduce re-identification risk."""
    requests = read_table(spark, data_dir, "service_requests")
    labels = requests.select("notification_number", *LUMPED_COLUMNS)
    return privacy.replace_rare_values(labels, LUMPED_COLUMNS, min_count)


def adaptive_location_grid(
    spark: SparkSession, data_dir: str, min_group: int = 5
) -> DataFrame:
    """Assign each request the finest grid where its (node, date) group reaches ``min_group``."""
    requests = _read_projected_requests(spark, data_dir).dropna(
        subset=["creation_timestamp"]
    )
    dated = requests.withColumn("creation_date", utc_date("creation_timestamp"))
    return privacy.with_adaptive_grid(
        dated, ["creation_date"], ADAPTIVE_GRID_METRES, min_group
    ).select(
        "notification_number",
        "creation_date",
        "grid_m",
        "grid_easting",
        "grid_northing",
    )


def release_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spatial and temporal displacement of released requests per suburb."""
    grid_columns = privacy.snap_to_grid(RELEASE_GRID_METRES)
    snapped = _read_projected_requests(spark, data_dir).withColumns(grid_columns)
    shift_m = F.expr(
        "sqrt(pow(easting - grid_easting, 2) + pow(northing - grid_northing, 2))"
    )
    time_shift = F.pmod(
        F.unix_seconds("creation_timestamp"), RELEASE_PERIOD_HOURS * HOUR_SECONDS
    )
    return snapped.groupBy("official_suburb").agg(
        F.count("*").alias("requests"),
        F.avg(shift_m).alias("mean_shift_m"),
        F.max(shift_m).alias("max_shift_m"),
        F.max(time_shift).alias("max_time_shift_seconds"),
        F.count_distinct("grid_easting", "grid_northing").alias("grid_nodes"),
    )


def release_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of k-anonymity group sizes over grid node, period and directorate."""
    grid_columns = privacy.snap_to_grid(RELEASE_GRID_METRES).values()
    period = floor_hours("creation_timestamp", RELEASE_PERIOD_HOURS)
    requests = _read_projected_requests(spark, data_dir)
    sizes = privacy.group_size_distribution(
        requests, [*grid_columns, period, "directorate"]
    )
    return sizes.withColumnRenamed("members", "requests")


def _read_projected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = read_table(spark, data_dir, "service_requests")
    return to_utm(requests.filter(SERVICE_REGION.contains()), METRIC_SRID)
