"""Parse the wind sheets into readings and join them to service requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.times import is_on_the_hour
from civicgrid.municipality import (
    CATCHMENT_STATION,
    RELEASE_PERIOD_HOURS,
    STATION_RANGE_METRES,
    WIND_CLOCK_ZONE,
)
from civicgrid.operators import proximity, readings, sheets
from civicgrid.operators.relational import (
    filter_by_sample_keys,
    null_safe_join,
    top_n_per_key,
)
from civicgrid.operators.sheets import WIND_COLUMNS
from civicgrid.plans.geography import suburb_centroids
from civicgrid.session import resolve_output_folder
from civicgrid.sources import store
from civicgrid.sources.tables import read_table

SPEED_BAND_WIDTH = 2
TOP_SPEED_BAND = 10


def station_readings(
    spark: SparkSession, data_dir: str, station: str, zone: str = WIND_CLOCK_ZONE
) -> DataFrame:
    """Parse readings from columns whose headers contain ``station``, keeping duplicate hours."""
    sheet_rows = read_table(spark, data_dir, "wind_sheets")
    return sheets.parse_sheet_readings(
        sheet_rows, sheets.find_station_layout(sheet_rows, station), zone
    )


def wind_readings(
    spark: SparkSession, data_dir: str, zone: str = WIND_CLOCK_ZONE
) -> DataFrame:
    """Return readings deduplicated by station and timestamp, keeping the latest correction."""
    sheet_rows = read_table(spark, data_dir, "wind_sheets")
    deduplicated = sheets.deduplicate_readings(
        sheets.parse_sheet_readings(
            sheet_rows, sheets.detect_station_layouts(sheet_rows), zone
        )
    )
    return deduplicated.select("station", "date_time", *WIND_COLUMNS)


def with_nearest_station(
    points: DataFrame, wind: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add the nearest ``station`` in range and its ``distance_m``, or nulls.

    Each station in ``wind`` is located at the centroid of the suburb with the same name. If
    several suburbs match, the one with the lowest ``suburb_id`` is used.
    """
    candidates = centroids.dropna(subset=["longitude"]).withColumnRenamed(
        "suburb_name", "station"
    )
    matched_suburbs = filter_by_sample_keys(candidates, wind, "station")
    station_centroids = top_n_per_key(
        matched_suburbs, ["station"], [F.asc("suburb_id")], 1
    )
    stations = store.materialise(
        proximity.select_as_targets(station_centroids, "station")
    )
    return proximity.with_nearest_target(
        points, stations, "station", STATION_RANGE_METRES
    )


def clean_station_wind(
    spark: SparkSession,
    data_dir: str,
    station: str = CATCHMENT_STATION,
    zone: str = WIND_CLOCK_ZONE,
) -> DataFrame:
    """Return one station's typed time series with the source sheet and row of each reading."""
    series = station_readings(spark, data_dir, station, zone)
    return series.select("sheet_name", "row_no", "date_time", *WIND_COLUMNS)


def load_wind_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zone: str = WIND_CLOCK_ZONE,
) -> DataFrame:
    """Load all sheets into the ``wind_readings`` table, with one row per station and timestamp."""
    path = f"{resolve_output_folder(spark, output_dir)}/wind_readings"
    return store.publish_table(wind_readings(spark, data_dir, zone), path)


def normalise_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each sheet's headers to snake_case to help detect schema drift."""
    return sheets.normalise_headers(read_table(spark, data_dir, "wind_sheets"))


def wind_six_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six-hour wind means per station, with arithmetic and circular mean directions."""
    circular_columns = {"circular_dir_deg": "wind_dir_deg"}
    means = readings.resample(
        wind_readings(spark, data_dir), 6, ["station"], circular_columns
    )
    return means.selectExpr(
        "station",
        "date_time AS period_start",
        "readings",
        "wind_speed_m_sec",
        "wind_dir_deg",
        "circular_dir_deg",
    )


def wind_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's complete hourly readings. Requests in a gap get no wind data."""
    return readings.find_outages(
        wind_readings(spark, data_dir), WIND_COLUMNS, ["station"]
    )


def wind_fingerprint_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings that would uniquely identify their hour if published."""
    wind = wind_readings(spark, data_dir)
    return readings.count_unique_fingerprints(
        wind, WIND_COLUMNS, RELEASE_PERIOD_HOURS, ["station"]
    )


def nearest_station_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with its nearest station's wind reading for its creation hour."""
    requests, wind = _load_requests_and_wind(spark, data_dir)
    enriched = readings.join_by_period(
        requests, wind, "creation_timestamp", by=["station"]
    )
    return enriched.select(
        "notification_number", "station", "distance_m", *WIND_COLUMNS
    )


def latest_wind_before_request(
    spark: SparkSession, data_dir: str, max_age_hours: int = 6
) -> DataFrame:
    """As-of join requests to their nearest station's latest complete reading to cover outages."""
    requests, wind = _load_requests_and_wind(spark, data_dir)
    enriched = readings.join_asof(
        requests, wind.dropna(), "creation_timestamp", max_age_hours, ["station"]
    )
    return enriched.selectExpr(
        "notification_number", "station", "date_time AS reading_time", *WIND_COLUMNS
    )


def request_rate_by_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per 1,000 station-hours by fault code and wind speed band."""
    requests, wind = _load_requests_and_wind(spark, data_dir)
    hourly_wind = wind.filter(
        is_on_the_hour("date_time") & (F.col("wind_speed_m_sec") >= 0)
    )
    speed_bands = hourly_wind.select(
        "station", "date_time", _speed_band().alias("speed_from")
    )
    exposure = speed_bands.groupBy("speed_from").agg(
        F.count("*").alias("station_hours")
    )
    counts = (
        readings.join_by_period(
            requests, speed_bands, "creation_timestamp", by=["station"]
        )
        .dropna(subset=["speed_from"])
        .groupBy("code", "speed_from")
        .agg(F.count("*").alias("requests"))
    )
    rate = F.col("requests") * 1000 / F.col("station_hours")
    return null_safe_join(counts, exposure, ["speed_from"]).withColumn(
        "per_1000_hours", rate
    )


def _speed_band() -> Column:
    capped_speed = F.least("wind_speed_m_sec", F.lit(TOP_SPEED_BAND))
    return (F.floor(capped_speed / SPEED_BAND_WIDTH) * SPEED_BAND_WIDTH).cast("int")


def _load_requests_and_wind(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    wind = store.materialise(wind_readings(spark, data_dir))
    requests = read_table(spark, data_dir, "service_requests")
    return with_nearest_station(requests, wind, suburb_centroids(spark, data_dir)), wind
