"""Point-in-polygon joins.

Containment is strict (boundary points are excluded) and uses the even-odd rule over all rings, with
straight edges in the layer's own coordinates. Holes, unclosed rings and self-intersecting rings need
no preprocessing.

:func:`index_polygons` collects layer statistics and picks one of two exact strategies. Both are
equi-joins on a tile key with a plain arithmetic predicate, so they support codegen. The index is
broadcast if its estimated size allows; otherwise both sides are shuffled and skewed tiles are split.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.functions.numbers import sql_double
from civicgrid.operators import tiling
from civicgrid.operators.polygons import explode_edges, explode_rings, with_bounds
from civicgrid.operators.relational import (
    with_columns_evaluated_once,
    can_broadcast,
    null_safe_join,
    with_join_hint,
    with_sql_columns,
)
from civicgrid.sources.store import materialise

MAX_CELL_SIDES = 6

# Up to this many polygons, each point has few enough candidate edges to test without an aggregation.
FEW_POLYGONS = 64

# Hash table size of one entry for each index type, excluding the polygon key.
CELL_ENTRY_BYTES = 320
EDGE_ENTRY_BYTES = 112

_TILE_KEY_SQL = "xxhash64(tile_size, tile_column, tile_row)"
_VERTEX_ORIENTATION_SQL = shapes.orientation_sql("e", "v.x", "v.y")


@dataclass(frozen=True)
class PolygonIndex(ABC):
    """Spatial index over a polygon layer for point-in-polygon joins."""

    key: str
    entries: DataFrame
    max_bytes: float
    extent: tuple[float, float, float, float]

    @abstractmethod
    def pairs(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Return one row per point and containing polygon, with the point's columns and the key."""

    @abstractmethod
    def locate(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Return each point once, with the minimum key of its containing polygons, or null if none."""

    def count_inside(
        self, points: DataFrame, conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Count the points matching each named condition, for each polygon that contains points."""
        counts = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return self.pairs(points).groupBy(self.key).agg(*counts)

    def within(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        """Like :meth:`locate`, but drop points that are not inside any polygon."""
        located = self.locate(points.filter(self.in_extent(x, y)), x, y)
        return located.filter(F.col(self.key).isNotNull())

    def in_extent(self, x: str = "longitude", y: str = "latitude") -> Column:
        """Return a predicate for the layer's bounding box that can be pushed down to the scan."""
        min_x, min_y, max_x, max_y = self.extent
        return F.col(x).between(min_x, max_x) & F.col(y).between(min_y, max_y)

    def stored(self) -> Self:
        """Return a copy with materialised entries, for reuse across many batches of points."""
        return replace(self, entries=materialise(self.entries))


@dataclass(frozen=True)
class CellIndex(PolygonIndex):
    """Index for non-overlapping convex cells of similar size, such as a hexagon grid.

    A point is inside if it is on the interior side of every edge. At most one cell can match, so a
    left join is sufficient and no aggregation is needed.
    """

    tile_size: float

    def pairs(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        return self.within(points, x, y)

    def locate(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        predicates = [
            f"_tile = {_tile_key_sql(x, y, self.tile_size, self.tile_size)}",
            f"{x} > _min_x AND {x} < _max_x AND {y} > _min_y AND {y} < _max_y",
        ]
        for start in range(0, 4 * MAX_CELL_SIDES, 4):
            x1, y1, dx, dy = (f"get(_sides, {start + offset})" for offset in range(4))
            predicates.append(f"{dx} * ({y} - {y1}) > {dy} * ({x} - {x1})")
        entries = with_join_hint(self.entries, self.max_bytes)

        def join_cells(df: DataFrame) -> DataFrame:
            joined = df.join(entries, F.expr(" AND ".join(predicates)), "left")
            return joined.withColumn(self.key, F.col("_key")).drop(*entries.columns)

        if can_broadcast(points.sparkSession, self.max_bytes):
            return join_cells(points)
        # Points with no location would all share one tile key and cause skew, so they skip the shuffle.
        in_bounds = self.in_extent(x, y)
        unmatched = points.filter(~in_bounds | in_bounds.isNull()).withColumn(
            self.key, F.lit(None)
        )
        return join_cells(points.filter(in_bounds)).unionByName(unmatched)


@dataclass(frozen=True)
class EdgeIndex(PolygonIndex):
    """For any polygons: concave, detailed, overlapping or of very different sizes.

    Tiles are as flat as an average edge, and list the edges that a ray to the east could cross.
    Each distinct position joins those few edges and counts its crossings per distinct shape, so
    neither a hot address, nor a long border, nor a pile of copies adds work.

    Each distinct shape is listed under its lowest key, which ``copies`` maps to all its keys.
    """

    copies: DataFrame
    tile_heights: dict[float, float]
    few_polygons: bool

    def pairs(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        matches = self._for_each_copy(
            self._enclosing(points.select(x, y).distinct(), x, y)
        )
        return null_safe_join(
            points.filter(self.in_extent(x, y)), matches, [x, y], "inner"
        )

    def locate(
        self, points: DataFrame, x: str = "longitude", y: str = "latitude"
    ) -> DataFrame:
        is_small = self.few_polygons and can_broadcast(
            points.sparkSession, self.max_bytes
        )
        if is_small or points.isStreaming:
            return self._locate_in_place(points, x, y)
        matches = self._enclosing(points.select(x, y).distinct(), x, y)
        return null_safe_join(
            points, matches.groupBy(x, y).agg(F.min("_key").alias(self.key)), [x, y]
        )

    def count_inside(
        self, points: DataFrame, conditions: Mapping[str, Column]
    ) -> DataFrame:
        counts = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        positions = points.groupBy("longitude", "latitude").agg(*counts)
        by_shape = self._enclosing(positions, "longitude", "latitude").groupBy("_key")
        return self._for_each_copy(
            by_shape.agg(*(F.sum(name).alias(name) for name in conditions))
        )

    def _enclosing(self, positions: DataFrame, x: str, y: str) -> DataFrame:
        """Join ``positions``, which must be distinct, to the ``_key`` of each containing shape."""
        tile_keys = ", ".join(
            _tile_key_sql(x, y, *size) for size in self.tile_heights.items()
        )
        crossing = F.expr(shapes.ray_crossing_sql("_edge", x, y))
        return (
            positions.filter(self.in_extent(x, y))
            .selectExpr("*", f"explode(array({tile_keys})) AS _tile")
            .join(with_join_hint(self.entries, self.max_bytes), "_tile")
            .filter(f"{y} >= _edge.y1 AND {y} <= _edge.y2 AND {x} > _min_x")
            .groupBy(*positions.columns, "_key")
            .agg(
                ((F.sum(crossing) % 2 == 1) & F.every(crossing.isNotNull())).alias(
                    "_inside"
                )
            )
            .filter("_inside")
            .drop("_inside")
        )

    def _for_each_copy(self, df: DataFrame) -> DataFrame:
        return null_safe_join(df, self.copies, ["_key"], "inner").drop("_key")

    def _locate_in_place(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Locate points without aggregating them, by joining each to an array of its tile's edges."""
        by_shape = self.entries.groupBy("_tile", "_key", "_min_x")
        shapes_by_tile = (
            by_shape.agg(F.collect_list("_edge").alias("edges"))
            .groupBy("_tile")
            .agg(F.collect_list(F.struct("_key", "_min_x", "edges")).alias("_shapes"))
        )
        matches = f"filter(_shapes, s -> {x} > s._min_x AND {shapes.contains_point_sql('s.edges', x, y)})"
        points = points.withColumn(self.key, F.lit(None))
        for size in self.tile_heights.items():
            tiled = with_sql_columns(points, _tile=_tile_key_sql(x, y, *size))
            joined = null_safe_join(
                tiled, with_join_hint(shapes_by_tile, self.max_bytes), ["_tile"]
            )
            located = with_columns_evaluated_once(
                joined, _lowest=F.expr(f"array_min({matches}._key)")
            )
            points = located.withColumn(self.key, F.least(self.key, "_lowest")).select(
                points.columns
            )
        return points


def index_polygons(
    polygons: DataFrame, key: str, known_disjoint: bool = False
) -> PolygonIndex:
    """Build a spatial index on the ``shape`` column, identifying rows by the unique column ``key``.

    Scans the layer to collect statistics. Cells are also checked for overlap, unless ``known_disjoint``.
    """
    boxes = with_bounds(polygons.select(F.col(key).alias("_key"), "shape")).filter(
        tiling.HAS_AREA
    )
    extent_stats = _collect_extent_stats(boxes)
    levels = tiling.Tiling.for_octaves(
        {row.octave: row.polygons for row in extent_stats}
    )
    extent = tuple(
        agg_fn((row[name] for row in extent_stats), default=0.0)
        for agg_fn, name in zip((min, min, max, max), tiling.BOX_COLUMNS)
    )

    if len(levels.sizes) == 1 and all(row.all_cells for row in extent_stats):
        (tile_size,) = levels.sizes
        cells = tiling.cover(
            _with_sides(boxes).withColumn("tile_size", F.lit(tile_size))
        )
        max_bytes = sum(
            row.polygons
            * levels.max_span(row.octave) ** 2
            * (CELL_ENTRY_BYTES + row.key_bytes)
            for row in extent_stats
        )
        if known_disjoint or _is_provably_disjoint(cells):
            return CellIndex(
                key, _build_cell_entries(cells), max_bytes, extent, tile_size
            )

    heights, max_bytes = _choose_tile_heights(extent_stats, levels)
    dedup_cols = [*tiling.BOX_COLUMNS, "shape"]
    unique_shapes = with_sql_columns(
        boxes.groupBy(*dedup_cols).agg(F.min("_key").alias("_key")),
        tile_size=levels.own_size,
        tile_height=tiling.octave_lookup_sql(
            {o: heights[s] for o, s in levels.size_by_octave.items()}
        ),
    )
    key_map = null_safe_join(
        boxes.withColumnRenamed("_key", key), unique_shapes, dedup_cols
    ).select("_key", key)
    few_polygons = sum(row.polygons for row in extent_stats) <= FEW_POLYGONS
    return EdgeIndex(
        key,
        _build_edge_entries(unique_shapes),
        max_bytes,
        extent,
        key_map,
        heights,
        few_polygons,
    )


def _tile_key_sql(x: str, y: str, width: float, height: float) -> str:
    width = sql_double(width)
    height = sql_double(height)
    return f"xxhash64({width}, floor({x} / {width}), floor({y} / {height}))"


def _collect_extent_stats(boxes: DataFrame) -> list[Row]:
    """Collect statistics per octave (power-of-two size bucket), at most a few thousand rows."""
    total_rise = "aggregate(edges, 0D, (total, e) -> total + (e.y2 - e.y1))"
    orientations = f"transform(shape[0][0], v -> int(sign({_VERTEX_ORIENTATION_SQL})))"
    # A convex ring never has vertices on both sides of an edge; if it winds once, it ascends only once.
    is_cell = f"""CASE
        WHEN size(shape) != 1 OR size(shape[0]) != 1 OR size(edges) > {MAX_CELL_SIDES} THEN false
        ELSE {total_rise} < 3 * (max_y - min_y)
             AND forall(edges, e -> size(array_except({orientations}, array(0))) = 1) END"""
    return (
        with_columns_evaluated_once(boxes, edges=shapes.edges("shape"))
        .groupBy(F.expr(tiling.OCTAVE).alias("octave"))
        .agg(
            F.count("*").alias("polygons"),
            F.expr("sum(size(edges)) AS edges"),
            F.expr(f"sum({total_rise}) AS rise"),
            F.expr(f"every({is_cell}) AS all_cells"),
            F.expr("coalesce(max(octet_length(string(_key))), 0) AS key_bytes"),
            *tiling.bounding_box_aggs(),
        )
        .collect()
    )


def _with_sides(cells: DataFrame) -> DataFrame:
    """Add ``sides``: each edge's lower endpoint and a direction with the interior on its left."""
    orientation = f"sign(aggregate(shape[0][0], 0D, (total, v) -> total + {_VERTEX_ORIENTATION_SQL}))"
    sides = f"""zip_with(edges, transform(edges, e -> {orientation}), (e, turn) ->
        array(e.x1, e.y1, turn * (e.x2 - e.x1), turn * (e.y2 - e.y1)))"""
    return with_sql_columns(
        cells.withColumn("edges", shapes.edges("shape")), sides=sides
    )


def _is_provably_disjoint(cells: DataFrame) -> bool:
    """Return whether all cells with overlapping bounding boxes are separated by a shared edge.

    Short-circuits on the first pair that is not, so duplicate cells are never compared exhaustively.
    """
    cells = cells.selectExpr(
        f"{_TILE_KEY_SQL} AS _tile", "_key", "sides", *tiling.BOX_COLUMNS
    )
    reversed_sides = "transform(b.sides, s -> array(s[0], s[1], -s[2], -s[3]))"
    may_overlap = F.expr(
        f"""a._tile = b._tile AND a._key != b._key AND {tiling.BOXES_OVERLAP}
                         AND NOT arrays_overlap(a.sides, {reversed_sides})"""
    )
    return (
        cells.alias("a")
        .join(cells.alias("b").hint("merge"), may_overlap, "left_semi")
        .isEmpty()
    )


def _build_cell_entries(cells: DataFrame) -> DataFrame:
    # Pad each cell to MAX_CELL_SIDES by repeating its sides.
    return cells.selectExpr(
        f"{_TILE_KEY_SQL} AS _tile",
        "_key",
        f"flatten(slice(concat(sides, sides), 1, {MAX_CELL_SIDES})) AS _sides",
        *(f"{name} AS _{name}" for name in tiling.BOX_COLUMNS),
    )


def _choose_tile_heights(
    extent_stats: list[Row], levels: tiling.Tiling
) -> tuple[dict[float, float], float]:
    """Return the tile height for each tile size and an upper bound on the index size in bytes."""
    heights, max_bytes = {}, 0.0
    for size in levels.sizes:
        level_stats = [
            row for row in extent_stats if levels.size_by_octave[row.octave] == size
        ]
        heights[size] = min(
            size,
            sum(row.rise for row in level_stats)
            / sum(row.edges for row in level_stats),
        )
        for row in level_stats:
            max_entries = (row.rise / heights[size] + 2 * row.edges) * levels.max_span(
                row.octave
            )
            max_bytes += max_entries * (EDGE_ENTRY_BYTES + row.key_bytes)
    return heights, max_bytes


def _build_edge_entries(boxes: DataFrame) -> DataFrame:
    """Assign each edge to the tiles in its y range, from its polygon's western bound to the edge."""
    tile_rows = "sequence(floor(edge.y1 / tile_height), floor(edge.y2 / tile_height))"
    tile_columns = "sequence(floor(min_x / tile_size), floor(greatest(edge.x1, edge.x2) / tile_size))"
    return (
        explode_edges(explode_rings(boxes))
        .selectExpr("*", f"explode({tile_rows}) AS tile_row")
        .selectExpr("*", f"explode({tile_columns}) AS tile_column")
        .selectExpr(
            f"{_TILE_KEY_SQL} AS _tile", "_key", "min_x AS _min_x", "edge AS _edge"
        )
    )
