"""Compare approximate aggregates with exact results and evaluate models on holdout data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from civicgrid.operators import models
from civicgrid.operators.clustering import cluster_by_category_distribution
from civicgrid.plans import estimates, indexing_sql, predictions, wind_sql
from tests.support import (
    assert_rows,
    data_dir,
    make_dataframe,
    rows,
    run_sql,
    parse_utc,
)

SCALE = "sf0.1"


@pytest.fixture(scope="module")
def requests() -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir(SCALE)}/service_requests.parquet")
    hours = (df.completion_timestamp - df.creation_timestamp).dt.total_seconds() / 3600
    held_out = df.notification_number.str[-1].isin(["0", "5"])
    return df.assign(hours=hours.where(hours > 0), held_out=held_out)


def same(column: pd.Series, value) -> pd.Series:
    return column.isna() if value is None else column == value


def test_approx_quantile_rank_error_is_within_one_percent(spark, requests):
    completed = requests.dropna(subset="hours")
    result = estimates.approx_completion_quantiles(spark, data_dir(SCALE)).collect()
    assert sum(row.completed for row in result) == len(completed)
    for suburb, n, *quantiles in result:
        hours = sorted(completed.hours[same(completed.official_suburb, suburb)])
        assert n == len(hours) and quantiles == sorted(quantiles)
        for p, estimate in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            low = max(1, math.floor((p - 0.01) * n))
            high = min(n, math.ceil((p + 0.01) * n) + 1)
            assert hours[low - 1] <= estimate <= hours[high - 1]


def test_approx_distinct_site_counts_are_within_five_percent(spark, requests):
    located = requests.dropna(subset=["latitude", "longitude", "creation_timestamp"])
    month = located.creation_timestamp.dt.strftime("%Y-%m")
    result = estimates.approx_distinct_sites(spark, data_dir(SCALE)).collect()
    assert sum(row.requests for row in result) == 2 * len(located)
    for row in result:
        in_month = (month == row.creation_month) | (row.creation_month == "all")
        group = located[same(located.directorate, row.directorate) & in_month]
        exact = len(set(zip(group.latitude, group.longitude)))
        assert row.requests == len(group) and abs(row.sites - exact) <= max(
            2, 0.05 * exact
        )


def test_approx_frequent_sites_includes_heavy_hitters_and_excludes_rare_sites(
    spark, requests
):
    exact = requests.value_counts(["latitude", "longitude"])
    result = estimates.approx_frequent_sites(spark, data_dir(SCALE)).collect()
    assert result and set(exact.index[exact >= 0.002 * exact.sum()]) <= {
        row[:2] for row in result
    }
    for row in result:
        assert row.located == exact.sum()
        assert (
            abs(row.requests - exact[row[:2]]) <= 0.001 * row.located <= exact[row[:2]]
        )


def test_completion_hours_model_beats_median_baseline(spark, requests):
    train_hours = requests.hours[~requests.held_out].dropna()
    result = predictions.predict_completion_hours(spark, data_dir(SCALE)).toPandas()
    assert len(result) == len(requests) - len(train_hours)
    assert result.predicted_hours.between(0, math.inf, "neither").all()
    log_mae = np.log(result.predicted_hours / result.actual_hours).abs().mean()
    assert (
        log_mae
        <= 0.85 * np.log(train_hours.median() / result.actual_hours).abs().mean()
    )


def test_cause_classifier_beats_majority_baseline_and_is_calibrated(spark, requests):
    train_labels = requests.cause_code_group[~requests.held_out].dropna()
    result = predictions.predict_missing_cause(spark, data_dir(SCALE)).toPandas()
    assert len(result) == len(requests) - len(train_labels)
    assert (
        result.predicted_group.isin(train_labels).all()
        and result.confidence.between(0, 1).all()
    )
    labelled = result.dropna()
    accuracy = (labelled.predicted_group == labelled.actual_group).mean()
    assert accuracy >= (labelled.actual_group == train_labels.mode()[0]).mean() + 0.1
    assert abs(labelled.confidence.mean() - accuracy) < 0.05


def test_forecast_beats_mean_baseline(spark, requests):
    day = requests.creation_timestamp.dt.floor("D")
    train_df = requests[day <= day.max() - pd.Timedelta(days=28)]
    train_days = (day.max() - day.min()).days - 27
    result = predictions.forecast_daily_requests(spark, data_dir(SCALE)).toPandas()
    assert len(result) == 28 * train_df.directorate.nunique(dropna=False)
    means = {
        d: same(train_df.directorate, d).sum() / train_days
        for d in {*result.directorate}
    }
    baseline_error = (
        (result.actual - [means[d] for d in result.directorate]).abs().sum()
    )
    assert (result.forecast >= 0).all()
    assert (result.actual - result.forecast).abs().sum() <= 0.9 * baseline_error


def test_forecast_has_no_leakage_from_holdout_period(spark):
    def forecast(extra_rows):
        events = [
            ("a", parse_utc(f"2024-01-0{day}"))
            for day in [1, 2, 2, 4, 6] + [5] * extra_rows
        ]
        events += [("new", parse_utc("2024-01-06")), ("a", None)]
        df = make_dataframe(spark, events, "k string, t timestamp")
        return rows(models.backtest_daily_forecast(df, "k", "t", days=2).drop("actual"))

    assert forecast(0) == forecast(9) and len(forecast(0)) == 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_wind_imputation_beats_station_mean_baseline(spark, scale):
    wind_df = run_sql(wind_sql.LOAD_WIND_READINGS, data_dir(scale)).to_pandas()
    train_df = wind_df[wind_df.date_time.dt.day % 10 != 0].dropna(
        subset="wind_speed_m_sec"
    )
    result = predictions.impute_station_wind(spark, data_dir(scale)).toPandas()
    assert (
        len(result) == len(wind_df) - len(train_df)
        and (result.predicted_speed >= 0).all()
    )
    means = result.station.map(train_df.groupby("station").wind_speed_m_sec.mean())
    mae = (result.predicted_speed - result.actual_speed).abs().mean()
    assert mae <= 0.6 * (means - result.actual_speed).abs().mean()


@pytest.mark.parametrize("own_value", [0.1, 90.0, None])
def test_imputation_has_no_target_leakage(spark, own_value):
    day1, day2, day3 = (parse_utc(f"2024-01-0{day}") for day in (1, 2, 3))
    series = [("a", day1, 2.0, True), ("b", day1, 4.0, True), ("b", day2, 12.0, True)]
    series += [("a", day2, own_value, False), ("a", day3, own_value, False)]
    df = make_dataframe(
        spark, series, "s string, date_time timestamp, v double, train boolean"
    )
    result = models.impute_from_peers(df, "s", "v", F.col("train"), "guess")
    assert_rows(
        result.select("date_time", "guess"), [(day2, 3.0), (day3, 2.0)], tolerance=0
    )


def test_models_handle_unseen_categories_and_return_null_without_training_data(spark):
    schema = "clue string, hours double, cause string"
    train_df = make_dataframe(
        spark, [("a", 2.0, "x"), ("a", 2.0, "x"), ("b", 8.0, "y")], schema
    )
    unseen_df = make_dataframe(spark, [("z", None, None), (None, None, None)], schema)
    hours_df = models.predict_positive(train_df, unseen_df, "hours", ["clue"], "guess")
    assert all(2 <= row.guess <= 8 for row in hours_df.collect())
    causes_df = models.predict_category(train_df, unseen_df, "cause", ["clue"])
    assert_rows(causes_df.select("prediction", "confidence"), [("x", 0.6)] * 2)

    hours_df = models.predict_positive(
        train_df.limit(0), unseen_df, "hours", ["clue"], "guess"
    )
    causes_df = models.predict_category(train_df.limit(0), unseen_df, "cause", ["clue"])
    assert (
        rows(hours_df.select("guess"))
        == rows(causes_df.select("prediction"))
        == [(None,)] * 2
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_explain_over_a_third_of_the_variance(spark, scale):
    sql = f"SELECT hex_index, directorate FROM {indexing_sql.REQUESTS_WITH_HEXAGON}"
    requests_df = run_sql(sql, data_dir(scale)).to_pandas()
    counts = pd.crosstab(
        requests_df.hex_index, requests_df.directorate.fillna("(none)")
    )
    counts = counts[counts.sum(axis=1) >= 20]
    shares = counts.div(counts.sum(axis=1), axis=0)

    result = predictions.cluster_hex_profiles(spark, data_dir(scale)).toPandas()
    result = result.set_index("hex_index").sort_index()
    assert result.requests.to_dict() == counts.sum(axis=1).to_dict()
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4]
    residuals = shares - shares.groupby(result.cluster_no).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.65 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_is_independent_of_partitioning(spark):
    profiles = ["xxx", "xxx", "xxy", "yyy", "yyz", "zzz", "zzx", "xyz"]
    df = make_dataframe(
        spark,
        [(n, c) for n, profile in enumerate(profiles) for c in profile],
        "g int, c string",
    )
    assert rows(cluster_by_category_distribution(df, "g", "c", 3)) == rows(
        cluster_by_category_distribution(df.repartition(5), "g", "c", 3)
    )
    two_clusters_df = cluster_by_category_distribution(df.where("g < 3"), "g", "c", 4)
    assert_rows(two_clusters_df, [(0, 3, 1), (1, 3, 1), (2, 3, 2)])


def test_clustering_recovers_synthetic_clusters_with_many_rare_categories(
    spark, caplog
):
    common_df = spark.range(200 * 40).selectExpr("id div 40 AS cell", "id % 40 AS kind")
    signal_df = spark.range(200 * 24).selectExpr(
        "id div 24 AS cell", "100 * (cell % 4 + 1) + id % 8"
    )
    noise_df = spark.range(200 * 3).selectExpr("id div 3", "pmod(xxhash64(id), 40)")
    combined_df = common_df.union(signal_df).union(noise_df)
    result = cluster_by_category_distribution(combined_df, "cell", "kind", 4).select(
        "cell", "cluster_no"
    )
    assert_rows(result, [(cell, cell % 4 + 1) for cell in range(200)])
    assert "had not settled" not in caplog.text
    cluster_by_category_distribution(combined_df, "cell", "kind", 4, max_passes=1)
    assert "had not settled" in caplog.text


def test_imputation_includes_outlier_peer_values(spark):
    calm_day = parse_utc("2024-01-01")
    storm_day = parse_utc("2024-01-02")
    readings = [
        ("a", calm_day, 1.0),
        ("b", calm_day, 0.1),
        ("a", storm_day, None),
        ("b", storm_day, 20.0),
    ]
    wind_df = make_dataframe(
        spark, readings, "station string, date_time timestamp, speed double"
    )
    imputed_df = models.impute_from_peers(
        wind_df, "station", "speed", F.expr("speed <= 1 IS TRUE"), "guess"
    )
    assert_rows(imputed_df.select("station", "guess"), [("a", 200.0), ("b", 0.1)])


def test_rejects_min_share_below_sketch_accuracy(spark):
    with pytest.raises(ValueError, match="sketch"):
        estimates.approx_frequent_sites(spark, data_dir(), min_share=1e-5)
