"""Time series of sensor readings: resampling, gap detection and joins to events.

Readings have a ``date_time`` column. Where a function takes ``by`` columns, they identify the sensor.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civicgrid.functions.numbers import finite
from civicgrid.functions.times import (
    HOUR_SECONDS,
    floor_hours,
    is_on_the_hour,
    periods_since_epoch,
)
from civicgrid.operators.relational import null_safe_join, with_sql_columns

# Ordered windows over a sensor's readings are partitioned into blocks of this many hours.
BLOCK_HOURS = 4096


def resample(
    readings: DataFrame,
    hours: int,
    by: Sequence[str] = (),
    circular: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the number of ``readings`` and the mean of every double column per period.

    ``date_time`` becomes the period's start. Means are arithmetic and skip missing values.
    ``circular`` adds ``{name: column}`` circular means of directions, so 350 and 10 average to 0.
    """
    double_cols = [
        name for name, dtype in readings.dtypes if dtype == "double" and name not in by
    ]
    return readings.groupBy(
        *by, floor_hours("date_time", hours).alias("date_time")
    ).agg(
        F.count("*").alias("readings"),
        *(F.avg(finite(name)).alias(name) for name in double_cols),
        *(
            _circular_mean(column).alias(name)
            for name, column in (circular or {}).items()
        ),
    )


def join_by_period(
    events: DataFrame,
    readings: DataFrame,
    time_col: str,
    hours: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join each event to the reading timestamped at the start of its period.

    There must be at most one reading per sensor and timestamp.
    """
    bucketed = events.withColumn("date_time", floor_hours(time_col, hours))
    return null_safe_join(bucketed, readings, ["date_time", *by]).drop("date_time")


def join_asof(
    events: DataFrame,
    readings: DataFrame,
    time_col: str,
    max_age_hours: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join each event to its sensor's latest unexpired reading at or before ``time_col``.

    Each reading is valid until the next one, for at most ``max_age_hours``, and is replicated to
    every hour of that interval. Events then equi-join on their hour and are never sorted. There must
    be at most one reading per sensor and timestamp.
    """
    hour_us = HOUR_SECONDS * 10**6
    block_us = BLOCK_HOURS * HOUR_SECONDS * 10**6
    block_readings = with_sql_columns(
        readings.withColumnsRenamed({name: f"_{name}" for name in by}),
        _from="unix_micros(date_time)",
        _until=f"unix_micros(date_time) + {max_age_hours * hour_us}",
    ).selectExpr(
        "*",
        f"explode(sequence(floor(_from / {block_us}), floor(_until / {block_us}))) _block",
    )
    sensor_keys = [f"_{name}" for name in by]
    next_start = F.lead("_from").over(
        Window.partitionBy("_block", *sensor_keys).orderBy("_from")
    )
    intervals = with_sql_columns(
        block_readings.withColumn("_until", F.least("_until", next_start - 1)),
        _from=f"greatest(_from, _block * {block_us})",
        _until=f"least(_until, (_block + 1) * {block_us} - 1)",
    ).filter("_from <= _until")
    hours_sql = f"explode(sequence(floor(_from / {hour_us}), floor(_until / {hour_us}))) AS _hour"
    join_conditions = [
        periods_since_epoch(time_col, HOUR_SECONDS) == F.col("_hour"),
        *(F.col(name) == F.col(f"_{name}") for name in by),
        F.unix_micros(time_col).between(F.col("_from"), F.col("_until")),
    ]
    joined = events.join(intervals.selectExpr("*", hours_sql), join_conditions, "left")
    return joined.drop("_from", "_until", "_block", "_hour", *sensor_keys)


def find_outages(
    readings: DataFrame, value_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Find runs of consecutive hours that have no reading or a null in any of ``value_cols``.

    Only hours between a sensor's first and last reading are considered. Returns ``first_hour``,
    ``last_hour``, ``hours`` and ``absent_hours``, the number of hours with no row at all. There must
    be at most one reading per sensor and timestamp.
    """
    hourly = readings.filter(is_on_the_hour("date_time")).select(
        *by,
        periods_since_epoch("date_time", HOUR_SECONDS).alias("hour"),
        periods_since_epoch("date_time", BLOCK_HOURS * HOUR_SECONDS).alias("block"),
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in value_cols)).alias(
            "sound"
        ),
    )

    # Key each outage by the last complete hour before it, from its own block or an earlier one.
    def preceding_window(order_col: str, *partition_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    last_complete_hour = F.max(F.when(F.col("sound"), F.col("hour")))
    blocks = hourly.groupBy("block", *by).agg(last_complete_hour.alias("carried"))
    blocks = blocks.withColumn(
        "carried", F.max("carried").over(preceding_window("block", *by))
    )
    anchored = hourly.withColumn(
        "anchor", last_complete_hour.over(preceding_window("hour", "block", *by))
    )
    return (
        null_safe_join(
            anchored.filter("NOT (sound AND anchor <=> hour - 1)"),
            blocks,
            ["block", *by],
        )
        .groupBy(*by, F.coalesce("anchor", "carried").alias("anchor"))
        .agg(
            F.coalesce(F.coalesce("anchor", "carried") + 1, F.min("hour")).alias(
                "first"
            ),
            F.expr("max(hour - int(sound))").alias("last"),
            F.count_if(~F.col("sound")).alias("incomplete"),
        )
        .filter("first <= last")
        .selectExpr(
            *by,
            f"timestamp_seconds(first * {HOUR_SECONDS}) AS first_hour",
            f"timestamp_seconds(last * {HOUR_SECONDS}) AS last_hour",
            "last - first + 1 AS hours",
            "last - first + 1 - incomplete AS absent_hours",
        )
    )


def count_unique_fingerprints(
    readings: DataFrame, value_cols: Sequence[str], hours: int, by: Sequence[str]
) -> DataFrame:
    """Count each sensor's complete ``readings`` and how many ``value_cols`` uniquely identify.

    ``unique_overall`` counts those unique across all of the sensor's readings, and
    ``unique_in_period`` those unique within their period of ``hours``.
    """
    return (
        readings.dropna(subset=list(value_cols))
        .groupBy(*by, *value_cols, floor_hours("date_time", hours))
        .count()
        .groupBy(*by, *value_cols)
        .agg(
            F.sum("count").alias("seen"), F.count_if(F.col("count") == 1).alias("alone")
        )
        .groupBy(*by)
        .agg(
            F.sum("seen").alias("readings"),
            F.count_if(F.col("seen") == 1).alias("unique_overall"),
            F.sum("alone").alias("unique_in_period"),
        )
    )


def _circular_mean(degrees: str) -> Column:
    """Return the circular mean in degrees to six decimals, or null if the unit vectors cancel out."""
    angle = F.radians(finite(degrees))
    east = F.sum(F.sin(angle))
    north = F.sum(F.cos(angle))
    direction = F.round(F.pmod(F.degrees(F.atan2(east, north)) + 360, 360), 6) % 360
    return F.when(F.hypot(east, north) >= 1e-9, direction)
