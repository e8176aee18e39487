"""Streaming jobs for the request change feed, which has duplicate and out-of-order messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.operators.containment import PolygonIndex
from civicgrid.operators.relational import get_latest_rows, null_safe_join
from civicgrid.sources import store
from civicgrid.sources.keyed_table import KeyedTable
from civicgrid.sources.tables import (
    REQUEST_COLUMNS,
    VERSION_ORDER,
    request_number_prefix,
)
from civicgrid.streaming.runner import sync_aggregation, run_stream

KEY = "notification_number"

# Length of the hexagon ID prefix shared by about 2,400 neighbouring hexagons.
DISTRICT_DIGITS = 7


def track_latest_state(
    updates: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain ``request_states``: each request's latest version and its ``versions`` count."""
    value_columns = [name for name in REQUEST_COLUMNS if name != KEY]
    latest = F.max_by(
        F.struct(*value_columns, "update_id", "changed_at"), F.struct(*VERSION_ORDER)
    )
    states = (
        updates.dropDuplicates(["update_id"])
        .groupBy(KEY)
        .agg(latest.alias("newest"), F.count("*").alias("versions"))
        .select(KEY, "newest.*", "versions")
    )
    path = f"{output_dir}/request_states"
    table = KeyedTable(
        updates.sparkSession, path, [KEY], states.schema, request_number_prefix()
    )
    return sync_aggregation(states, table, every)


def refresh_counts(
    snapshot: DataFrame,
    updates: DataFrame,
    hexagons: PolygonIndex,
    output_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain ``hexagon_counts``: snapshot and current request counts per hexagon and directorate.

    ``placements`` tracks each request's current group. A newer version decrements the old group's
    count and increments the new one's, so a batch reads and writes only the affected partitions.
    """
    spark, hexagons = snapshot.sparkSession, hexagons.stored()
    group_keys = [hexagons.key, "directorate"]

    def assign_hexagons(versions: DataFrame) -> DataFrame:
        return hexagons.locate(versions).select(KEY, *VERSION_ORDER, *group_keys)

    baseline = assign_hexagons(
        snapshot.selectExpr("*", "timestamp(NULL) changed_at", "bigint(NULL) update_id")
    )
    placements = KeyedTable(
        spark,
        f"{output_dir}/placements",
        [KEY],
        baseline.schema,
        request_number_prefix(),
    )
    totals = (
        placements.upsert(baseline, version=0)
        .dropna(subset=[hexagons.key])
        .groupBy(*group_keys)
    )
    totals = totals.agg(
        F.count("*").alias("requests_before"), F.count("*").alias("requests_now")
    )
    district = F.left(F.col(hexagons.key).cast("string"), F.lit(DISTRICT_DIGITS))
    counts = KeyedTable(
        spark, f"{output_dir}/hexagon_counts", group_keys, totals.schema, district
    )
    counts.upsert(totals, version=0)

    def apply_updates(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        incoming = store.materialise(
            assign_hexagons(get_latest_rows(batch_df, [KEY], VERSION_ORDER))
        )
        previous = placements.read(before=version, near=incoming).join(
            incoming, KEY, "left_semi"
        )
        current = placements.upsert(
            get_latest_rows(previous.unionByName(incoming), [KEY], VERSION_ORDER),
            version,
        )
        deltas = current.selectExpr(*group_keys, "1 AS n").union(
            previous.selectExpr(*group_keys, "-1")
        )
        deltas = (
            deltas.dropna(subset=[hexagons.key])
            .groupBy(*group_keys)
            .agg(F.sum("n").alias("n"))
        )
        deltas = store.materialise(deltas.filter("n != 0"))
        existing = null_safe_join(
            counts.read(before=version, near=deltas), deltas, group_keys, "left_semi"
        )
        updated = null_safe_join(deltas, existing, group_keys).fillna(
            0, ["requests_before", "requests_now"]
        )
        new_count = F.col("requests_now") + F.col("n")
        counts.upsert(updated.withColumn("requests_now", new_count).drop("n"), version)

    run_stream(updates, apply_updates, counts.path, every)
    return counts.read().filter("requests_before > 0 OR requests_now > 0")
