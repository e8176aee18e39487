"""Match each report to the latest earlier nearby report of the same kind, without an all-pairs join.

Positions are bucketed into grid cells small enough that any two reports in a cell are within the
search radius. A report's match is therefore never older than the previous report in its own cell,
so each report is a candidate only for the *next* report in each neighbouring cell. This limits the
comparisons to a few dozen per report, however many reports share an address.

A *slot* is a (kind, cell, period) bucket, where the period length equals the maximum time gap.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.sphere import WORLD_BOUNDS, haversine_distance_m
from civicgrid.functions.times import periods_since_epoch
from civicgrid.operators.proximity import (
    POSITION,
    TARGET_POSITION,
    SphereGrid,
    join_within_radius,
)
from civicgrid.operators.relational import assign_blocks, null_safe_join
from civicgrid.sources.store import materialise, materialise_with_metric

BLOCK_ROWS = 50_000


def find_latest_nearby(
    reports: DataFrame,
    key: str,
    kind_col: str,
    time_col: str,
    radius_m: float,
    max_gap_seconds: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``key``, ``earlier_key``, ``gap_seconds`` and ``distance_m`` for each matched report.

    Reports are ordered by ``time_col``, then by the unique ``key``. A match is the latest earlier
    report with the same ``kind_col`` within ``radius_m`` and ``max_gap_seconds``. Reports without a
    kind, time or position are ignored.

    To handle skew, if a slot exceeds ``block_rows`` reports, all reports of its kind and period are
    first split into blocks and matched within each block. Only the block boundary events are then
    matched together with the remaining reports.
    """
    cell_diagonal_m = 0.99 * radius_m
    cell_centre = SphereGrid(cell_diagonal_m / math.sqrt(2)).centre(*POSITION)
    events = reports.dropna(subset=[kind_col, time_col]).filter(WORLD_BOUNDS.contains())
    events = events.select(
        F.col(key).alias("key"),
        F.col(kind_col).alias("kind"),
        F.unix_micros(time_col).alias("micros"),
        periods_since_epoch(time_col, max_gap_seconds).alias("period"),
        F.struct(
            *(c.alias(name) for c, name in zip(cell_centre, TARGET_POSITION))
        ).alias("home"),
        *POSITION,
        F.lit(True).alias("unmatched"),
    )
    slot_sizes = events.groupBy("kind", "home", "period").count()
    slots, max_slot_size = materialise_with_metric(slot_sizes, F.max("count"))

    if max_slot_size <= block_rows:
        matches = _match_events(events, slots, ["kind"], radius_m, max_gap_seconds)
    else:
        hot_keys = (
            slots.filter(F.col("count") > block_rows)
            .select("kind", "period")
            .distinct()
        )
        skewed, non_skewed = (
            null_safe_join(events, hot_keys, hot_keys.columns, how)
            for how in ("left_semi", "left_anti")
        )
        skewed = assign_blocks(skewed, ["kind", "micros", "key"], block_rows)
        block_slots = skewed.select("kind", "block", "home", "period").distinct()
        block_matches = materialise(
            _match_events(
                skewed, block_slots, ["kind", "block"], radius_m, max_gap_seconds
            )
        )
        remaining = non_skewed.union(
            _get_block_boundary_events(skewed, block_matches).select(*events.columns)
        )
        matches = block_matches.union(
            _match_events(remaining, slots, ["kind"], radius_m, max_gap_seconds)
        )
    return matches.withColumnRenamed("key", key)


def _match_events(
    events: DataFrame,
    slots: DataFrame,
    on: list[str],
    radius_m: float,
    max_gap_seconds: int,
) -> DataFrame:
    """Match the events flagged ``unmatched`` against all events with the same ``on`` keys."""
    target_slots = slots.selectExpr(
        *on,
        "home.*",
        "period AS slot_period",
        "explode(array(period - 1, period)) AS period",
    )
    candidates = join_within_radius(
        events, target_slots, 1.5 * radius_m, on=[*on, "period"]
    )

    slot_keys = [*TARGET_POSITION, "slot_period", *on]
    latest_first = Window.partitionBy(*slot_keys).orderBy(
        F.desc("micros"), F.desc("key")
    )
    needs_match = F.expr(
        "unmatched AND period = slot_period AND home = struct(target_lon, target_lat)"
    )
    next_unmatched = F.last(
        F.when(needs_match, F.struct("key", "micros", *POSITION)), ignorenulls=True
    )
    return (
        candidates.withColumn(
            "next",
            next_unmatched.over(
                latest_first.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("gap_micros", F.col("next.micros") - F.col("micros"))
        .withColumn(
            "distance_m",
            haversine_distance_m(*POSITION, "next.longitude", "next.latitude"),
        )
        .filter(
            (F.col("gap_micros") <= max_gap_seconds * 10**6)
            & (F.col("distance_m") <= radius_m)
        )
        .groupBy(*slot_keys, F.col("next.key").alias("next_key"))
        .agg(F.max(F.struct("micros", "key", "gap_micros", "distance_m")).alias("last"))
        .selectExpr(
            "next_key AS key",
            "last.key AS earlier_key",
            "last.gap_micros div 1000000 AS gap_seconds",
            "last.distance_m",
        )
    )


def _get_block_boundary_events(
    block_events: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the events unmatched within their block, plus each block's latest per position."""
    latest_first = Window.partitionBy("block", "kind", "period", *POSITION).orderBy(
        F.desc("micros"), F.desc("key")
    )
    return (
        block_events.withColumn("is_last", F.row_number().over(latest_first) == 1)
        .join(matches, "key", "left")
        .withColumn("unmatched", F.col("earlier_key").isNull())
        .filter("unmatched OR is_last")
    )
