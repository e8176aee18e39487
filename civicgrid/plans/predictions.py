"""Machine learning jobs. Some labelled rows are held out of training to measure model error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.times import hours_between, utc_date
from civicgrid.operators import models
from civicgrid.operators.clustering import cluster_by_category_distribution
from civicgrid.plans.indexing import requests_in_hexagons
from civicgrid.plans.wind import wind_readings
from civicgrid.sources.store import materialise
from civicgrid.sources.tables import read_table

KNOWN_WHEN_REPORTED = (
    "directorate",
    "branch",
    "section",
    "code_group",
    "code",
    "official_suburb",
)
CAUSE_CLUES = ("code", "code_group", "directorate")

# Held out for testing: requests by the last digit of their number, readings by day of the month.
HELD_OUT_DIGITS = ("0", "5")
HELD_OUT_DAYS = (10, 20, 30)


def predict_completion_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hours to completion for open and held-out requests from report-time features."""
    hours = hours_between("creation_timestamp", "completion_timestamp")
    requests = read_table(spark, data_dir, "service_requests")
    requests = requests.withColumn("actual_hours", F.when(hours > 0, hours))
    training, scoring = _split(requests, F.col("actual_hours"))
    return models.predict_positive(
        training, scoring, "actual_hours", KNOWN_WHEN_REPORTED, "predicted_hours"
    ).select("notification_number", "actual_hours", "predicted_hours")


def predict_missing_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cause group of unlabelled and held-out requests."""
    requests = read_table(spark, data_dir, "service_requests")
    training, scoring = _split(requests, F.col("cause_code_group"))
    return models.predict_category(
        training, scoring, "cause_code_group", CAUSE_CLUES
    ).selectExpr(
        "notification_number",
        "cause_code_group AS actual_group",
        "prediction AS predicted_group",
        "confidence",
    )


def forecast_daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of each directorate's daily request volume on the last four weeks."""
    requests = read_table(spark, data_dir, "service_requests")
    return models.backtest_daily_forecast(requests, "directorate", "creation_timestamp")


def impute_station_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's wind speed for outages and held-out days from the other stations."""
    wind = wind_readings(spark, data_dir)
    speeds = materialise(
        wind.selectExpr("station", "date_time", "wind_speed_m_sec actual_speed")
    )
    is_held_out = F.dayofmonth(utc_date("date_time")).isin(*HELD_OUT_DAYS)
    is_train = F.col("actual_speed").isNotNull() & ~is_held_out
    return models.impute_from_peers(
        speeds, "station", "actual_speed", is_train, "predicted_speed"
    )


def cluster_hex_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_requests: int = 20
) -> DataFrame:
    """Cluster hexagons by their distribution of requests across directorates."""
    requests = requests_in_hexagons(spark, data_dir)
    clustered = cluster_by_category_distribution(
        requests, "hex_index", "directorate", clusters, min_requests
    )
    return clustered.withColumnRenamed("size", "requests")


def _split(requests: DataFrame, target: Column) -> tuple[DataFrame, DataFrame]:
    is_held_out = F.substring("notification_number", -1, 1).isin(*HELD_OUT_DIGITS)
    is_train = target.isNotNull() & ~is_held_out
    return requests.filter(is_train), requests.filter(~is_train)
