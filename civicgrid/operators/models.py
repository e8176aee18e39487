"""Lightweight imputation and forecasting models, all fitted by distributed aggregation."""

import datetime
import math
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.times import utc_date
from civicgrid.operators.relational import null_safe_join
from civicgrid.operators.summaries import fill_missing_dates
from civicgrid.sources.store import materialise

HASHED_FEATURES = 2**16

# The ridge penalty, as a number of pseudo-observations in which a feature has no effect.
PRIOR_ROWS = 10


def predict_positive(
    train_df: DataFrame,
    df: DataFrame,
    target: str,
    features: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, predicted by a ridge regression of log ``target`` on string ``features``.

    The model is fitted on the weighted mean of each feature combination, which is equivalent to
    fitting on individual rows. Features are hashed, so the model has a fixed size and unseen values
    need no special handling. The prediction is null if there are no training rows.
    """
    groups = train_df.groupBy(*features)
    means = materialise(
        groups.agg(F.avg(F.ln(target)).alias("label"), F.count("*").alias("n"))
    )
    n_rows, min_label, max_label = means.agg(
        F.sum("n"), F.min("label"), F.max("label")
    ).first()
    if not n_rows or math.isclose(min_label, max_label):
        return df.withColumn(output_col, F.exp(F.lit(min_label).cast("double")))
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=HASHED_FEATURES
    )
    model = LinearRegression(
        weightCol="n",
        regParam=PRIOR_ROWS / n_rows,
        standardization=False,
        maxIter=20,
        tol=1e-4,
    ).fit(hasher.transform(means))
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    scored = model.transform(hasher.transform(df))
    return scored.select(*df.columns, F.exp(clipped).alias(output_col))


def predict_category(
    train_df: DataFrame,
    df: DataFrame,
    target: str,
    features: Sequence[str],
    min_support: int = 3,
) -> DataFrame:
    """Add the ``prediction`` of ``target`` and its ``confidence``.

    ``features`` are string columns ordered from most to least specific. The prediction is the most
    frequent training target for the row's first feature value seen at least ``min_support`` times,
    falling back to the global mode. The confidence is that target's share of the same training rows,
    smoothed by Laplace's rule of succession.
    """
    feature_values = F.posexplode(F.array(*features, F.lit(""))).alias("clue", "value")
    rules = materialise(
        train_df.select(target, feature_values)
        .groupBy("clue", "value", target)
        .count()
        .groupBy("clue", "value")
        .agg(
            F.min(F.struct(-F.col("count"), target))[target].alias("prediction"),
            ((F.max("count") + 1) / (F.sum("count") + 2)).alias("confidence"),
            F.sum("count").alias("support"),
        )
        .filter((F.col("support") >= min_support) | (F.col("clue") == len(features)))
    )
    scored = df
    for position, feature in enumerate(features):
        feature_rules = rules.filter(F.col("clue") == position).select(
            F.col("value").alias(feature),
            F.struct("prediction", "confidence").alias(f"_by_{feature}"),
        )
        scored = null_safe_join(scored, feature_rules, [feature])
    fallback = rules.filter(F.col("clue") == len(features)).select(
        F.struct("prediction", "confidence")
    )
    best_rule = F.coalesce(
        *(f"_by_{feature}" for feature in features), fallback.scalar()
    )
    return scored.withColumn("_best", best_rule).select(*df.columns, "_best.*")


def backtest_daily_forecast(
    df: DataFrame, category: str, time_col: str, days: int = 28
) -> DataFrame:
    """Return the ``actual`` count and ``forecast`` per category for each of the last ``days`` UTC days.

    The forecast uses only data before this holdout period: the mean over the preceding ``days``,
    scaled by a day-of-week factor. Categories that first appear in the holdout period are excluded.
    """
    by_day = df.dropna(subset=[time_col]).groupBy(
        category, utc_date(time_col).alias("calendar_date")
    )
    daily_counts = materialise(by_day.agg(F.count("*").alias("actual")))
    start_date, end_date = daily_counts.agg(
        F.min("calendar_date"), F.max("calendar_date")
    ).first()
    start_date, end_date = (
        F.lit(day or datetime.date(1970, 1, 1)) for day in (start_date, end_date)
    )

    age_days = F.datediff(end_date, "calendar_date")
    train_actual = F.when(age_days >= days, F.col("actual"))
    category_window = Window.partitionBy(category)
    weekday_window = Window.partitionBy(category, F.dayofweek("calendar_date"))
    level = F.avg(F.when(age_days < 2 * days, train_actual)).over(category_window)
    expected = F.avg(train_actual).over(category_window) * F.count(train_actual).over(
        weekday_window
    )
    observed = F.coalesce(F.sum(train_actual).over(weekday_window), F.lit(0))
    return (
        fill_missing_dates(daily_counts, category, start_date, end_date)
        .fillna(0, ["actual"])
        .withColumn(
            "forecast", level * (observed + PRIOR_ROWS) / (expected + PRIOR_ROWS)
        )
        .withColumn("_seen", F.sum(train_actual).over(category_window))
        .filter((age_days < days) & (F.col("_seen") > 0))
        .drop("_seen")
    )


def impute_from_peers(
    readings: DataFrame,
    sensor_col: str,
    value_col: str,
    is_training: Column,
    output_col: str,
) -> DataFrame:
    """Return the held-out readings with an estimate of ``value_col`` imputed from other sensors.

    The estimate is the sensor's training mean, scaled by the other sensors' average ratio of reading
    to training mean at the same timestamp. Without peer readings, it falls back to the unscaled mean.
    """
    means = (
        readings.filter(is_training)
        .groupBy(sensor_col)
        .agg(F.avg(value_col).alias("_mean"))
    )
    # Fixed-point millionths sum exactly, so subtracting a sensor's own ratio leaves no rounding error.
    ratio = F.try_divide(value_col, "_mean")
    scaled = null_safe_join(readings, means, [sensor_col], "inner").withColumn(
        "_own", F.when(ratio >= 0, (ratio * 1e6).try_cast("decimal(28)"))
    )
    totals_by_time = scaled.groupBy("date_time").agg(
        F.sum("_own").alias("_sum"), F.count("_own").alias("_count")
    )
    peer_ratio = F.expr(
        "try_divide((_sum - coalesce(_own, 0)) / 1e6, _count - int(_own IS NOT NULL))"
    )
    estimate = F.greatest(
        F.col("_mean") * F.coalesce(peer_ratio, F.lit(1.0)), F.lit(0.0)
    )
    held_out = null_safe_join(
        scaled.filter(~is_training), totals_by_time, ["date_time"]
    )
    return held_out.select(*readings.columns, estimate.alias(output_col))
