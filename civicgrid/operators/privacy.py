"""Anonymisation of identifiers, timestamps and locations, and re-identification risk metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicgrid import municipality
from civicgrid.functions.numbers import round_to_multiple
from civicgrid.functions.pseudonyms import compatible_pseudonym, hmac_pseudonym
from civicgrid.functions.sphere import BoundingBox
from civicgrid.functions.times import floor_hours, rounded_hours_between
from civicgrid.operators.readings import join_by_period
from civicgrid.operators.relational import null_safe_join, with_join_hint
from civicgrid.operators.utm import from_utm, to_utm
from civicgrid.sources.store import materialise

RELEASED_LABELS = (
    "official_suburb",
    "directorate",
    "department",
    "branch",
    "section",
    "code_group",
    "code",
    "cause_code",
)

# Allowlist of the columns that may be published in a release.
RELEASE_COLUMNS = (
    "hash_id",
    "creation_timestamp_6h",
    "duration_to_completion_hours",
    *RELEASED_LABELS,
    "wind_speed_m_sec",
    "wind_dir_deg",
    "longitude",
    "latitude",
)


def snap_to_grid(grid_size_m: int) -> dict[str, Column]:
    """Return the ``grid_easting`` and ``grid_northing`` nearest to ``easting`` and ``northing``."""
    axes = ("easting", "northing")
    return {
        f"grid_{axis}": round_to_multiple(F.col(axis), grid_size_m) for axis in axes
    }


def generalise_location(
    points: DataFrame,
    grid_size_m: int = municipality.RELEASE_GRID_METRES,
    srid: int = municipality.METRIC_SRID,
    region: BoundingBox = municipality.SERVICE_REGION,
) -> DataFrame:
    """Snap ``longitude`` and ``latitude`` to the nearest node of a metric grid.

    Adds ``grid_easting`` and ``grid_northing``. Points outside ``region`` get nulls in all four
    columns, so that exact coordinates never leak.
    """
    snapped = to_utm(points, srid, region.contains()).withColumns(
        snap_to_grid(grid_size_m)
    )
    return from_utm(
        snapped.drop("easting", "northing"), srid, ("grid_easting", "grid_northing")
    )


def anonymise_requests(
    requests: DataFrame, secret: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Pseudonymise request IDs and generalise their timestamps and locations.

    Returns only the pseudonym, six-hour creation period, duration in whole hours, labels and snapped
    location. Columns in ``keep`` pass through unchanged; drop sensitive ones before publishing.
    """
    notification_number = F.col("notification_number")
    if secret is None:
        pseudonym = compatible_pseudonym(notification_number)
    else:
        pseudonym = hmac_pseudonym(requests.sparkSession, notification_number, secret)
    created_col = "creation_timestamp"
    completed_col = "completion_timestamp"
    return generalise_location(requests).select(
        *keep,
        pseudonym.alias("hash_id"),
        floor_hours(created_col, municipality.RELEASE_PERIOD_HOURS).alias(
            "creation_timestamp_6h"
        ),
        rounded_hours_between(created_col, completed_col).alias(
            "duration_to_completion_hours"
        ),
        *RELEASED_LABELS,
        "longitude",
        "latitude",
    )


def release(
    anonymised: DataFrame,
    mean_wind: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join mean wind to :func:`anonymise_requests` output and select the release columns and ``keep``.

    Means are used because an hourly reading is nearly unique within its period and would reveal
    the hour.
    """
    hours = municipality.RELEASE_PERIOD_HOURS
    joined = join_by_period(anonymised, mean_wind, "creation_timestamp_6h", hours, by)
    return joined.select(*keep, *RELEASE_COLUMNS)


def with_adaptive_grid(
    points: DataFrame, by: Sequence[str], grid_sizes: Sequence[int], min_group: int
) -> DataFrame:
    """Add the first ``grid_m`` in ``grid_sizes`` at which a point is k-anonymous, and its grid node.

    A size qualifies if at least ``min_group`` still unassigned points share the node and the ``by``
    columns. The new columns are null if no size qualifies. Requires ``easting`` and ``northing``.

    Points with the same nodes at all sizes get the same assignment, so they are pre-aggregated. An
    assignment depends only on points no further away than the sum of the sizes. The counts are
    therefore shuffled once, into large tiles with an overlap margin, and the number of rows per
    tile is bounded by the grid sizes alone.
    """
    nodes = {
        f"_{name}_{size}": c
        for size in grid_sizes
        for name, c in snap_to_grid(size).items()
    }
    points = points.withColumns(nodes)
    groups = points.groupBy(*by, *nodes).count().withColumn("_placed", F.lit(None))

    margin = sum(grid_sizes) + grid_sizes[0]
    tile_keys, is_primary = [*by], F.lit(True)
    for axis in ("easting", "northing"):
        position = F.col(f"_grid_{axis}_{grid_sizes[0]}")
        first, primary, last = (
            F.floor((position + n * margin) / (32 * margin)) for n in (-1, 0, 1)
        )
        groups = groups.withColumn(f"_tile_{axis}", F.explode(F.sequence(first, last)))
        tile_keys = [*tile_keys, f"_tile_{axis}"]
        is_primary = is_primary & (F.col(f"_tile_{axis}") == primary)

    groups = groups.repartition(*tile_keys)
    for size in grid_sizes:
        node = {
            name: F.col(f"_{name}_{size}") for name in ("grid_easting", "grid_northing")
        }
        unassigned_count = F.sum(F.when(F.col("_placed").isNull(), F.col("count")))
        meets_threshold = (
            unassigned_count.over(Window.partitionBy(*tile_keys, *node.values()))
            >= min_group
        )
        assignment = F.struct(
            F.lit(size).alias("grid_m"), *(c.alias(name) for name, c in node.items())
        )
        groups = groups.withColumn(
            "_placed", F.coalesce("_placed", F.when(meets_threshold, assignment))
        )
    assignments = groups.filter(is_primary).select(*by, *nodes, "_placed.*")
    return null_safe_join(points, assignments, [*by, *nodes]).drop(*nodes)


def group_size_distribution(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Return the ``group_count``, ``members`` and ``cumulative_share`` for each ``group_size``.

    n rows have fewer than sqrt(2n) distinct group sizes, so the running total covers few rows.
    """
    sizes = df.groupBy(*keys).agg(F.count("*").alias("group_size"))
    histogram = sizes.groupBy("group_size").agg(F.count("*").alias("group_count"))
    histogram = histogram.withColumn(
        "members", F.col("group_size") * F.col("group_count")
    )

    # Compute a running total within each power-of-two band, then add the totals of the lower bands.
    banded = histogram.withColumn("band", F.length(F.bin("group_size")))
    band_offsets = (
        banded.groupBy(F.col("band").alias("own_band"))
        .agg(F.sum("members").alias("members"))
        .selectExpr("*", "explode(sequence(1, 63)) AS band")
        .groupBy("band")
        .agg(
            F.expr("sum(IF(own_band < band, members, 0L)) below"),
            F.sum("members").alias("total"),
        )
    )
    running_total = F.sum("members").over(
        Window.partitionBy("band").orderBy("group_size")
    )
    share = (F.col("below") + running_total) / F.col("total")
    shares = null_safe_join(banded, band_offsets, ["band"]).withColumn(
        "cumulative_share", share
    )
    return shares.select(*histogram.columns, "cumulative_share")


def replace_rare_values(
    df: DataFrame,
    columns: Sequence[str],
    min_count: int = 40,
    replacement: str = "Other",
) -> DataFrame:
    """Replace values that occur fewer than ``min_count`` times in each of the string ``columns``.

    Null is treated like any other value.
    """
    values = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    frequent = (
        values.groupBy("position", "value").count().filter(F.col("count") >= min_count)
    )
    entry_bytes = F.coalesce(F.octet_length("value"), F.lit(0)) * 2 + 96
    size_aggs = (
        F.sum(F.when(F.col("position") == n, entry_bytes)) for n in range(len(columns))
    )
    frequent = materialise(frequent)
    max_bytes = frequent.agg(*size_aggs).first()
    for position, name in enumerate(columns):
        lookup = frequent.filter(F.col("position") == position).selectExpr(
            f"value AS `{name}`", "true AS _frequent"
        )
        df = null_safe_join(
            df, with_join_hint(lookup, max_bytes[position] or 0), [name]
        )
        label = F.when(F.col("_frequent"), F.col(name)).otherwise(replacement)
        df = df.withColumn(name, label).drop("_frequent")
    return df
