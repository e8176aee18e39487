"""Approximate aggregations using mergeable sketches, with fixed memory regardless of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.sphere import has_coordinates
from civicgrid.functions.times import hours_between, utc_month
from civicgrid.sources.tables import read_table

PERCENTILES = (25, 50, 75, 95)

# Sized for errors of 0.1% in rank, 0.8% in distinct count and 0.03% of all rows in frequency.
RANK_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14
TRACKED_SITES = 10_000
LEAST_SHARE = 4 / TRACKED_SITES

# Pre-merge the per-task frequency sketches in this many groups to avoid a single-task bottleneck.
MERGE_GROUPS = 512


def approx_completion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of hours to completion for each suburb."""
    hours = hours_between("creation_timestamp", "completion_timestamp")
    quantiles = F.percentile_approx(
        hours, [p / 100 for p in PERCENTILES], RANK_ACCURACY
    )
    completed = read_table(spark, data_dir, "service_requests").filter(hours > 0)
    return completed.groupBy("official_suburb").agg(
        F.count("*").alias("completed"),
        *(quantiles[i].alias(f"p{p}_hours") for i, p in enumerate(PERCENTILES)),
    )


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations per directorate and month, with an "all" rollup across months."""
    requests = read_table(spark, data_dir, "service_requests")
    site_hash = F.xxhash64("latitude", "longitude")
    return (
        requests.filter(has_coordinates() & F.col("creation_timestamp").isNotNull())
        .groupBy("directorate", utc_month("creation_timestamp").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(site_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .withColumn("creation_month", F.explode(F.array("month", F.lit("all"))))
        .groupBy("directorate", "creation_month")
        .agg(
            F.sum("n").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"),
        )
    )


def approx_frequent_sites(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter coordinates, such as default locations.

    Returns those with an estimated share of at least ``min_share`` of all geolocated requests.
    """
    if min_share < LEAST_SHARE:
        raise ValueError(
            f"The sketch cannot find sites with a share below {LEAST_SHARE}."
        )
    # Doubles round-trip through strings losslessly; adding 0 normalises -0.0 to 0.0.
    site_key = "concat_ws(' ', latitude + 0D, longitude + 0D)"
    sketch = f"approx_top_k_accumulate({site_key}, {TRACKED_SITES})"
    merged_sketch = f"approx_top_k_combine(part, {TRACKED_SITES})"
    top_k = int(2 / min_share)
    geolocated = read_table(spark, data_dir, "service_requests").filter(
        has_coordinates()
    )
    return (
        geolocated.groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.expr(sketch).alias("part"), F.count("*").alias("n"))
        .agg(
            F.expr(f"approx_top_k_estimate({merged_sketch}, {top_k})").alias("sites"),
            F.sum("n").alias("located"),
        )
        .select(F.inline("sites"), "located")
        .filter(F.col("count") >= min_share * F.col("located"))
        .selectExpr(
            "double(split_part(item, ' ', 1)) AS latitude",
            "double(split_part(item, ' ', 2)) AS longitude",
            "count AS requests",
            "located",
        )
    )
