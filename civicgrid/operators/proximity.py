"""Spatial joins on great-circle distance.

*Points* have ``longitude`` and ``latitude``, *targets* have ``target_lon`` and ``target_lat``. Each
target is replicated to the dozen or so grid cells that its radius overlaps, and each point joins on
its own cell. Rows with missing or out-of-range coordinates never match.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.numbers import sql_double
from civicgrid.functions.sphere import (
    WORLD_BOUNDS,
    MEAN_EARTH_RADIUS_M,
    BoundingBox,
    haversine_distance_m,
)
from civicgrid.operators.relational import (
    null_safe_join,
    with_join_hint,
    with_sql_columns,
)
from civicgrid.sources.store import (
    materialise,
    materialise_with_metric,
    temporary_stages,
)

POSITION = ("longitude", "latitude")
TARGET_POSITION = ("target_lon", "target_lat")

# Above this many targets in one cell, nearest-neighbour search first tries a quarter of the radius.
SPARSE_CELL = 4
# Above this many, it uses branch and bound instead, splitting boxes down to BOX_TARGETS or fewer.
CROWDED_CELL = 128
BOX_TARGETS = 16
SMALLEST_CELL_M = 0.05

# Conservative size estimate for all replicas of one target in a hash table, excluding its key.
COPIES_PER_TARGET = 16
BYTES_PER_COPY = 64


@dataclass(frozen=True)
class SphereGrid:
    """A grid of cells at most ``side_m`` high and wide, in latitude rows that wrap at the date line."""

    side_m: float

    def cell(self, lon: str, lat: str) -> Column:
        """Return the ID of the cell that contains the point."""
        row = self._row(lat)
        count = self._column_count(row)
        return F.expr(
            f"shiftleft({row}, 32) + pmod(floor({lon} / 360 * {count}), {count})"
        )

    def centre(self, lon: str, lat: str) -> tuple[Column, Column]:
        """Return the longitude and latitude of the centre of the cell that contains the point."""
        count = self._column_count(self._row(lat))
        return (
            F.expr(
                f"pmod((floor({lon} / 360 * {count}) + 0.5D) * 360 / {count} + 180, 360) - 180"
            ),
            F.expr(
                f"greatest(-90D, least(90D, ({self._row(lat)} + 0.5D) * {self._step}))"
            ),
        )

    def cover(self, targets: DataFrame) -> DataFrame:
        """Replicate each target to every ``_cell`` that may contain a point within ``side_m`` of it."""
        radius_deg = sql_double(_metres_to_degrees(self.side_m))
        min_row = self._row(f"greatest(target_lat - {radius_deg}, -90D)")
        max_row = self._row(f"least(target_lat + {radius_deg}, 90D)")
        grid_rows = with_sql_columns(
            targets,
            _spread=f"""IF(abs(target_lat) + {radius_deg} >= 90, 180D,
                degrees(asin(sin(radians({radius_deg})) / cos(radians(target_lat)))))""",
        ).selectExpr("*", f"explode(sequence({min_row}, {max_row})) AS _row")
        first, last = (
            f"floor((target_lon {sign} _spread) / 360 * _count)" for sign in "-+"
        )
        grid_columns = f"sequence({first}, least({last}, {first} + _count - 1))"
        return (
            with_sql_columns(grid_rows, _count=self._column_count("_row"))
            .selectExpr("*", f"explode({grid_columns}) AS _column")
            .select(
                *targets.columns,
                F.expr("shiftleft(_row, 32) + pmod(_column, _count) _cell"),
            )
        )

    @property
    def _step(self) -> str:
        return sql_double(
            math.degrees(max(self.side_m, SMALLEST_CELL_M) / MEAN_EARTH_RADIUS_M)
        )

    def _row(self, lat: str) -> str:
        return f"floor({lat} / {self._step})"

    def _column_count(self, row: str) -> str:
        widest_latitude = f"(abs({row} + 0.5D) - 0.5D) * {self._step}"
        return (
            f"greatest(1L, ceil(360 * cos(radians({widest_latitude})) / {self._step}))"
        )


def select_as_targets(
    df: DataFrame, key: str, lon: str = "longitude", lat: str = "latitude"
) -> DataFrame:
    """Select ``key`` and the coordinates, renamed to ``target_lon`` and ``target_lat``."""
    return df.select(
        key, F.col(lon).alias("target_lon"), F.col(lat).alias("target_lat")
    )


def buffered_bounds(targets: DataFrame, radius_m: float) -> BoundingBox:
    """Return the targets' bounding box buffered by ``radius_m``, for pruning a scan of points."""
    bound_aggs = [agg_fn(axis) for axis in TARGET_POSITION for agg_fn in (F.min, F.max)]
    bbox = (
        targets.filter(WORLD_BOUNDS.contains(*TARGET_POSITION)).agg(*bound_aggs).first()
    )
    west, east, south, north = (bound or 0.0 for bound in bbox)
    lat_buffer = _metres_to_degrees(radius_m)
    max_abs_lat = min(90.0, max(-south, north) + lat_buffer)
    lon_buffer = lat_buffer / math.cos(math.radians(max_abs_lat))
    if west - lon_buffer < WORLD_BOUNDS.west or east + lon_buffer > WORLD_BOUNDS.east:
        return BoundingBox(
            WORLD_BOUNDS.west, WORLD_BOUNDS.east, south - lat_buffer, north + lat_buffer
        )
    return BoundingBox(
        west - lon_buffer, east + lon_buffer, south - lat_buffer, north + lat_buffer
    )


def join_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    target_bytes: float = math.inf,
) -> DataFrame:
    """Join each point to the targets within ``radius_m`` that also match the join keys in ``on``.

    Adds ``distance_m``. The targets are only broadcast if ``target_bytes`` gives an upper bound on
    their size after replication.
    """
    grid = SphereGrid(radius_m)
    target_cells = grid.cover(targets.filter(WORLD_BOUNDS.contains(*TARGET_POSITION)))
    return (
        points.filter(WORLD_BOUNDS.contains())
        .withColumn("_cell", grid.cell(*POSITION))
        .join(with_join_hint(target_cells, target_bytes), ["_cell", *on])
        .filter(_is_within_radius(radius_m))
        .withColumn("distance_m", _distance_to_target())
        .drop("_cell")
    )


def join_positions_within_radius(
    points: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Run :func:`join_within_radius` on the distinct target positions, broadcasting them if few."""
    positions = targets.select(*TARGET_POSITION).distinct()
    max_bytes = targets.count() * COPIES_PER_TARGET * BYTES_PER_COPY
    return join_within_radius(points, positions, radius_m, target_bytes=max_bytes)


def with_nearest_target(
    points: DataFrame, targets: DataFrame, key: str, radius_m: float
) -> DataFrame:
    """Add the ``key`` and ``distance_m`` of each point's nearest target, or nulls if none is in range.

    Returns one row per point. The search runs once per distinct position, however many rows share it.
    """
    nearest = find_nearest_targets(
        points.select(*POSITION).distinct(), targets, key, radius_m
    )
    return null_safe_join(points, nearest, POSITION)


def find_nearest_targets(
    points: DataFrame, targets: DataFrame, key: str, radius_m: float
) -> DataFrame:
    """Return points with a target within ``radius_m``, adding the nearest ``key`` and ``distance_m``.

    ``points`` must not contain duplicate rows. Ties go to the lowest key. No point is compared with
    every target of a dense cluster, whether it lies inside the cluster or next to it. The targets
    are read more than once, so materialise them if they are expensive to compute.
    """
    unique_targets = targets.filter(WORLD_BOUNDS.contains(*TARGET_POSITION)).groupBy(
        *TARGET_POSITION
    )
    unique_targets = unique_targets.agg(F.min(key).alias(key))
    max_per_cell, target_bytes = _compute_target_stats(unique_targets, key, radius_m)
    if max_per_cell > CROWDED_CELL:
        return _nearest_by_branch_and_bound(points, unique_targets, key, radius_m)

    candidate = F.when(
        F.col("_cell").isNotNull(),
        F.struct(_distance_to_target().alias("distance_m"), key),
    )
    nearest = points.filter(WORLD_BOUNDS.contains()).withColumn("_best", F.lit(None))
    for radius in (
        (radius_m / 4, radius_m) if max_per_cell > SPARSE_CELL else (radius_m,)
    ):
        grid = SphereGrid(radius)
        # Points that are already matched pass through on a hashed join key to avoid skew.
        cell = F.when(F.isnull("_best"), grid.cell(*POSITION)).otherwise(
            F.xxhash64(*POSITION)
        )
        target_cells = with_join_hint(grid.cover(unique_targets), target_bytes)
        nearest = (
            nearest.join(
                target_cells,
                (cell == F.col("_cell")) & _is_within_radius(radius),
                "left",
            )
            .groupBy(*points.columns)
            .agg(F.min(F.coalesce("_best", candidate)).alias("_best"))
        )
    matched = nearest.filter("_best IS NOT NULL")
    return matched.select(*points.columns, f"_best.{key}", "_best.distance_m")


def _distance_to_target() -> Column:
    return haversine_distance_m(*POSITION, *TARGET_POSITION)


def _is_within_radius(radius_m: float) -> Column:
    """Return a predicate that is true when the target is within ``radius_m`` of the point.

    A latitude pre-filter rules out a third of the candidates without any trigonometry.
    """
    in_lat_range = F.expr(
        f"abs(latitude - target_lat) <= {sql_double(_metres_to_degrees(radius_m))}"
    )
    return in_lat_range & (_distance_to_target() <= radius_m)


def _metres_to_degrees(metres: float) -> float:
    """Convert an arc length to degrees, adding a small tolerance for rounding error."""
    return math.degrees(metres / MEAN_EARTH_RADIUS_M + 1e-12)


def _nearest_by_branch_and_bound(
    points: DataFrame, targets: DataFrame, key: str, radius_m: float
) -> DataFrame:
    """Find nearest targets by branch and bound, with one representative target per dense box.

    The box side shrinks fourfold per iteration. A box is expanded for a point only if it could
    contain a better match than the nearest target found so far.
    """
    side_deg = 2.0 ** math.floor(math.log2(_metres_to_degrees(radius_m) / 2))
    remaining = targets.withColumn("_parent", F.lit(0))
    candidates = None
    has_remaining = True
    with temporary_stages(points.sparkSession) as keep_result:
        while has_remaining:
            entries, remaining, has_remaining = _select_box_representatives(
                remaining, side_deg
            )
            diagonal_m = math.radians(1.5 * side_deg) * MEAN_EARTH_RADIUS_M
            if candidates is None:
                pairs = join_within_radius(points, entries, radius_m + diagonal_m)
            else:
                parents = candidates.dropna(subset=["_box"]).withColumn(
                    "_parent", F.col("_box")
                )
                children = parents.select(*points.columns, "_parent").join(
                    entries, "_parent"
                )
                pairs = children.withColumn("distance_m", _distance_to_target())
                pairs = pairs.unionByName(candidates.filter("_box IS NULL"))
            best_distance = F.min("distance_m").over(
                Window.partitionBy(*points.columns)
            )
            lower_bound = F.col("distance_m") - F.when(F.isnull("_box"), 0).otherwise(
                diagonal_m
            )
            flagged = pairs.withColumn(
                "_hopeful", lower_bound <= F.least(best_distance, F.lit(radius_m))
            )
            candidates = materialise(flagged.filter("_hopeful").drop("_hopeful"))
            side_deg /= 4
        nearest = candidates.groupBy(*points.columns).agg(
            F.min(F.struct("distance_m", key)).alias("_best")
        )
        return keep_result(
            nearest.select(*points.columns, f"_best.{key}", "_best.distance_m")
        )


def _select_box_representatives(
    targets: DataFrame, side_deg: float
) -> tuple[DataFrame, DataFrame, int]:
    """Bucket targets into boxes of ``side_deg`` degrees and pick a representative per dense box.

    Returns a tuple of: the targets in sparse boxes plus one per dense ``_box``; all targets in dense
    boxes, with ``_parent`` set to their box; and the number of targets in dense boxes.
    """
    box_id = F.xxhash64(*(F.floor(F.col(axis) / side_deg) for axis in TARGET_POSITION))
    bucketed = targets.withColumn("_box", box_id)
    box_stats = bucketed.groupBy("_box").agg(
        F.count("*").alias("_spots"), F.min(F.struct(*targets.columns)).alias("_first")
    )
    can_split = F.lit(side_deg > _metres_to_degrees(SMALLEST_CELL_M))
    dense_boxes = materialise(
        box_stats.filter((F.col("_spots") > BOX_TARGETS) & can_split)
    )
    sparse_targets = null_safe_join(
        bucketed, dense_boxes, ["_box"], "left_anti"
    ).withColumn("_box", F.lit(None))
    dense_targets = null_safe_join(
        bucketed, dense_boxes, ["_box"], "left_semi"
    ).withColumn("_parent", F.col("_box"))
    entries = dense_boxes.select("_first.*", "_box").unionByName(sparse_targets)
    return entries, *materialise_with_metric(dense_targets.drop("_box"))


def _compute_target_stats(
    targets: DataFrame, key: str, side_m: float
) -> tuple[int, int]:
    """Return the maximum targets per cell and an upper bound on the replicated size in bytes."""
    replica_bytes = F.octet_length(F.col(key).cast("string")) + BYTES_PER_COPY
    cell_stats = targets.groupBy(SphereGrid(side_m).cell(*TARGET_POSITION)).agg(
        F.count("*").alias("targets"), F.sum(replica_bytes).alias("bytes")
    )
    max_per_cell, total_bytes = cell_stats.agg(F.max("targets"), F.sum("bytes")).first()
    return max_per_cell or 0, (total_bytes or 0) * COPIES_PER_TARGET
