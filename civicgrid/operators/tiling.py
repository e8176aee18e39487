"""Square tiling that turns a bounding box overlap join into an equi-join.

A *box* is a row with ``min_x``, ``min_y``, ``max_x`` and ``max_y``. No single tile size suits a
layer that mixes city blocks with rural districts, so boxes are grouped into levels by extent. Each
level has its own tile size, and no box covers more than a fixed number of tiles.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.functions.numbers import sql_double
from civicgrid.operators.relational import with_sql_columns

BOX_COLUMNS = ("min_x", "min_y", "max_x", "max_y")
HAS_AREA = "min_x < max_x AND min_y < max_y"
BOXES_OVERLAP = "a.min_x < b.max_x AND b.min_x < a.max_x AND a.min_y < b.max_y AND b.min_y < a.max_y"

# Base-2 exponent of a box's extent. Doubles allow about 2,100 values; real layers use about a dozen.
OCTAVE = "int(floor(log2(greatest(max_x - min_x, max_y - min_y))))"

# Each level holds the boxes that are from a quarter of a tile to 32 tiles wide.
OCTAVES_BELOW_TILE = 2
OCTAVES_PER_LEVEL = 7


@dataclass(frozen=True)
class Tiling:
    """A mapping from box octave to tile size."""

    size_by_octave: Mapping[int, float]

    @classmethod
    def for_octaves(cls, box_counts: Mapping[int, int]) -> "Tiling":
        """Build a tiling in which boxes of the most common octave are one to two tiles wide."""
        modal_octave = max(sorted(box_counts), key=box_counts.get, default=0)
        levels = {
            octave: (octave - modal_octave + OCTAVES_BELOW_TILE) // OCTAVES_PER_LEVEL
            for octave in box_counts or [modal_octave]
        }
        return cls(
            {
                o: 2.0 ** (modal_octave + n * OCTAVES_PER_LEVEL)
                for o, n in levels.items()
            }
        )

    @property
    def sizes(self) -> list[float]:
        """The distinct tile sizes, in ascending order."""
        return sorted(set(self.size_by_octave.values()))

    @property
    def own_size(self) -> str:
        """The SQL expression for the tile size of a box's own level."""
        return octave_lookup_sql(self.size_by_octave)

    def max_span(self, octave: int) -> int:
        """Return the maximum number of tiles a box of this octave can intersect along one axis."""
        return int(2.0 ** (octave + 1) / self.size_by_octave[octave] + 1.5)


def octave_lookup_sql(values: Mapping[int, float]) -> str:
    """Build a SQL expression that looks up a box's octave in ``values``."""
    entries = ", ".join(
        f"{octave}, {sql_double(value)}" for octave, value in values.items()
    )
    return f"map({entries})[{OCTAVE}]"


def bounding_box_aggs() -> list[Column]:
    """Return the aggregate expressions for the bounding box of a group of boxes."""
    agg_funcs = (F.min, F.min, F.max, F.max)
    return [
        agg_func(name).alias(name) for agg_func, name in zip(agg_funcs, BOX_COLUMNS)
    ]


def cover(boxes: DataFrame) -> DataFrame:
    """Explode each box into one row per tile that it intersects.

    Requires a ``tile_size`` column. Adds ``tile_row`` and ``tile_column``.
    """
    for name, axis in (("tile_row", "y"), ("tile_column", "x")):
        tiles = (
            f"sequence(floor(min_{axis} / tile_size), floor(max_{axis} / tile_size))"
        )
        boxes = boxes.selectExpr("*", f"explode({tiles}) AS {name}")
    return boxes


def join_overlapping_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each pair of boxes with a positive overlap area once, as structs ``a`` and ``b``.

    A pair is joined at the level of its larger box (the ``host`` side), in the tile containing the
    lower-left corner of the overlap. Two boxes from finer levels are never compared in a coarse tile.
    """
    left = left.filter(HAS_AREA)
    right = right.filter(HAS_AREA)
    octaves = left.selectExpr(f"{OCTAVE} AS octave").union(right.selectExpr(OCTAVE))
    tiling = Tiling.for_octaves(dict(octaves.groupBy("octave").count().collect()))
    sizes = ", ".join(map(sql_double, tiling.sizes))
    join_keys = ["host", "tile_size", "tile_row", "tile_column"]

    def explode_to_tiles(
        boxes: DataFrame, side: str, non_host_filter: str
    ) -> DataFrame:
        box_levels = (
            with_sql_columns(boxes, own_size=tiling.own_size)
            .selectExpr("*", f"explode(array({sizes})) AS tile_size")
            .selectExpr("*", "explode(array('a', 'b')) AS host")
            .filter(f"IF(host = '{side}', tile_size = own_size, {non_host_filter})")
        )
        return cover(box_levels).select(
            *join_keys, F.struct(*boxes.columns).alias(side)
        )

    return (
        explode_to_tiles(left, "a", "tile_size >= own_size")
        .join(
            explode_to_tiles(right, "b", "tile_size > own_size").hint("merge"),
            join_keys,
        )
        .filter(BOXES_OVERLAP)
        .filter("tile_column = floor(greatest(a.min_x, b.min_x) / tile_size)")
        .filter("tile_row = floor(greatest(a.min_y, b.min_y) / tile_size)")
        .select("a", "b")
    )
