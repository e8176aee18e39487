"""Exact summary tables for reporting.

Rows are pre-aggregated to counts per group and value, so steps that require sorting only process
a small histogram, even for heavily skewed groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.times import utc_date
from civicgrid.operators.relational import null_safe_join, top_n_per_key
from civicgrid.sources.store import materialise

# Log values this close to a Tukey fence count as inside it, so rounding cannot create outliers.
FENCE_TOLERANCE = 1e-9


def find_dominant_category(
    df: DataFrame, cell_col: str, category_col: str
) -> DataFrame:
    """Return each cell's most frequent category, its ``winner_count`` and the cell's ``total``.

    Null is treated as a value in both columns. Ties are broken by ascending category, nulls last.
    ``prevalence`` is the number of cells with the same dominant category.
    """
    sort_key = F.struct(-F.col("count"), F.col(category_col).isNull(), category_col)
    dominant = (
        df.groupBy(cell_col, category_col)
        .count()
        .groupBy(cell_col)
        .agg(
            F.min(sort_key)[category_col].alias(category_col),
            F.max("count").alias("winner_count"),
            F.sum("count").alias("total"),
        )
    )
    prevalence = dominant.groupBy(category_col).agg(F.count("*").alias("prevalence"))
    return null_safe_join(dominant, prevalence, [category_col])


def log_boxplot_stats(df: DataFrame, category_col: str, hours_col: str) -> DataFrame:
    """Compute log-scale quartiles, whiskers and outlier counts of whole hours per category.

    Null and non-positive durations are counted as ``dropped`` rather than ``plotted``.
    Whiskers extend to the furthest value within 1.5 interquartile ranges of the box.
    """
    positive_hours = F.when(F.col(hours_col) > 0, F.col(hours_col)).alias("value")
    histogram = df.groupBy(category_col, positive_hours).count()
    log_hours = F.ln("value")
    quartiles = F.percentile(log_hours, [0.25, 0.5, 0.75], F.col("count"))
    with_quartiles = histogram.withColumn(
        "box", quartiles.over(Window.partitionBy(category_col))
    )

    q1, median, q3 = (F.get("box", index) for index in range(3))
    fence_offset = 1.5 * (q3 - q1) + FENCE_TOLERANCE
    within_fences = log_hours.between(q1 - fence_offset, q3 + fence_offset)
    return with_quartiles.groupBy(category_col).agg(
        _sum_counts_where(log_hours.isNotNull()).alias("plotted"),
        _sum_counts_where(log_hours.isNull()).alias("dropped"),
        F.exp(F.max(q1)).alias("q1_hours"),
        F.exp(F.max(median)).alias("median_hours"),
        F.exp(F.max(q3)).alias("q3_hours"),
        F.min(F.when(within_fences, F.col("value"))).alias("lower_whisker_hours"),
        F.max(F.when(within_fences, F.col("value"))).alias("upper_whisker_hours"),
        _sum_counts_where(~within_fences).alias("outliers"),
    )


def duration_rollup(df: DataFrame, levels: Sequence[str], hours_col: str) -> DataFrame:
    """Roll up counts and the exact mean, median and 90th percentile of whole hours by ``levels``.

    ``depth`` is the number of levels that a row is grouped by.
    """
    # Add a zero-count row so that empty input still produces a grand total.
    placeholder = df.sparkSession.range(1, numPartitions=1).toDF("count")
    histogram = (
        df.groupBy(*levels, hours_col)
        .count()
        .unionByName(placeholder, allowMissingColumns=True)
    )
    completed = _sum_counts_where(F.col(hours_col).isNotNull())
    total_hours = F.sum(F.col(hours_col).cast("double") * F.col("count"))
    quantiles = F.percentile(hours_col, [0.5, 0.9], F.col("count"))
    totals = histogram.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("count").alias("requests"),
        completed.alias("completed"),
        F.try_divide(total_hours, completed).alias("mean_hours"),
        F.get(quantiles, 0).alias("median_hours"),
        F.get(quantiles, 1).alias("p90_hours"),
    )
    other_cols = (name for name in totals.columns if name != "depth")
    return totals.filter("requests > 0 OR depth = 0").select("depth", *other_cols)


def daily_backlog(
    df: DataFrame, category_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Compute ``opened`` and ``closed`` counts and the running ``backlog`` per category and UTC day.

    Each category covers every day from the table's earliest start date to its latest. End times
    before the start are clamped to the start, and rows with a null ``end_col`` remain open.
    """
    closed_at = F.when(F.col(end_col).isNotNull(), F.greatest(start_col, end_col))
    events = F.posexplode(F.array(utc_date(start_col), utc_date(closed_at))).alias(
        "closes", "day"
    )
    daily_counts = materialise(
        df.dropna(subset=[start_col])
        .select(category_col, events)
        .groupBy(category_col, F.col("day").alias("calendar_date"))
        .agg(F.expr("sum(1 - closes) AS opened"), F.expr("sum(closes) AS closed"))
    )
    date_range = daily_counts.filter("opened > 0").agg(
        F.min("calendar_date"), F.max("calendar_date")
    )
    start_date, end_date = (F.lit(day).cast("date") for day in date_range.first())
    filled = fill_missing_dates(
        daily_counts, category_col, start_date, end_date
    ).fillna(0, ["opened", "closed"])
    running_window = Window.partitionBy(category_col).orderBy("calendar_date")
    return filled.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
    )


def fill_missing_dates(
    daily: DataFrame, category_col: str, start_date: Column, end_date: Column
) -> DataFrame:
    """Return a row per category and ``calendar_date`` in the range, with nulls for missing days."""
    dates = F.explode(F.sequence(start_date, end_date)).alias("calendar_date")
    date_spine = daily.select(category_col).distinct().select(category_col, dates)
    return null_safe_join(date_spine, daily, [category_col, "calendar_date"])


def weighted_sample(
    df: DataFrame, group_col: str, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group, with a ``weight`` that sums to the group's row count.

    Rows are selected by a hash of their unique ``key``, so the sample is deterministic regardless
    of input order and task retries.
    """
    hash_order = [F.xxhash64(F.lit(seed), key), F.col(key)]
    weights = df.groupBy(group_col).agg(
        F.greatest(F.count(key) / size, F.lit(1.0)).alias("weight")
    )
    return null_safe_join(
        top_n_per_key(df, [group_col], hash_order, size), weights, [group_col]
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
