"""Intersection areas between the polygons of two layers.

No polygon is clipped. On a horizontal line, the length that two regions share is minus half the
signed sum of the distances between their boundary crossings. Integrating over y gives the
intersection area as a sum over edge pairs, which is exact even for concave shapes and holes. Only
edges with overlapping y ranges contribute, so a detailed shape is partitioned into horizontal bands
that are processed in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.operators import tiling
from civicgrid.operators.polygons import with_bounds, with_centroid
from civicgrid.operators.relational import with_sql_columns
from civicgrid.sources.store import materialise

EDGES_PER_BAND = 32


def compute_overlap_areas(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return both keys, ``overlap``, ``left_area`` and ``right_area`` where bounding boxes overlap.

    The layers must use the same planar coordinates. Pass the one with the simpler shapes as ``left``.
    """
    edge_pairs = _join_edges_on_y_overlap(
        _extract_signed_edges(left, left_key), _extract_signed_edges(right, right_key)
    )

    def x_offset_sql(y: str) -> str:
        dx_template = "({0}.x2 - {0}.x1) * (({1} - {0}.y1) / ({0}.y2 - {0}.y1))"
        return f"(e.x1 - f.x1) + {dx_template.format('e', y)} - {dx_template.format('f', y)}"

    mean_distance = """IF(below * above >= 0, abs(below + above),
                          (below * below + above * above) / abs(below - above)) / 2"""
    return (
        with_sql_columns(
            edge_pairs, below=x_offset_sql("low"), above=x_offset_sql("high")
        )
        .groupBy(
            F.col("left_key").alias(left_key),
            F.col("key").alias(right_key),
            "left_area",
            F.col("area").alias("right_area"),
        )
        .agg(
            F.expr(
                f"sum(-e.sign * f.sign * (high - low) * {mean_distance}) / 2 AS overlap"
            )
        )
    )


def _join_edges_on_y_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair edges ``e`` and ``f`` of candidate shapes that share the y range ``low`` to ``high``."""
    n_bands = f"greatest(1, size(edges) div {EDGES_PER_BAND})"
    right = with_sql_columns(
        right.filter(tiling.HAS_AREA), band_height=f"(max_y - min_y) / {n_bands}"
    )
    pairs = tiling.join_overlapping_boxes(left, right.drop("edges")).selectExpr(
        *(f"a.{name} AS left_{name}" for name in ("key", "area", "edges")),
        *(f"b.{name} AS {name}" for name in ("key", "area", "band_height")),
        "greatest(a.min_y, b.min_y) AS bottom",
        "least(a.max_y, b.max_y) AS top",
    )
    pairs_by_band = pairs.selectExpr("*", _explode_bands_sql("bottom", "top"))
    right_edges = right.selectExpr("key", "band_height", "explode(edges) AS f")
    edges_by_band = right_edges.selectExpr(
        "key", "f", _explode_bands_sql("f.y1", "f.y2")
    )
    return (
        pairs_by_band.join(edges_by_band.hint("merge"), ["key", "band"])
        .filter("f.y1 < top AND f.y2 > bottom")
        .selectExpr("*", "explode(left_edges) AS e")
        .selectExpr("*", "greatest(e.y1, f.y1) AS low", "least(e.y2, f.y2) AS high")
        .filter("low < high AND band = floor(low / band_height)")
    )


def _explode_bands_sql(min_y: str, max_y: str) -> str:
    return f"explode(sequence(floor({min_y} / band_height), floor({max_y} / band_height))) AS band"


def _extract_signed_edges(layer: DataFrame, key: str) -> DataFrame:
    """Return each shape's bounds, area and edges; ``sign`` is 1 on eastern edges, -1 on western ones."""
    next_vertex = "ring[(i + 1) % size(ring)]"
    ring_weights = f"""transform(polygon, (ring, ring_no) ->
        sign({shapes.signed_area_sql("ring")}) * IF(ring_no = 0, 1, -1))"""
    edges = f"""transform(shape, polygon -> zip_with(polygon, {ring_weights}, (ring, weight) ->
        transform(ring, (v, i) -> struct({shapes.edge_fields_sql("v", next_vertex)},
                                         weight * sign({next_vertex}.y - v.y) AS sign))))"""
    with_area = with_centroid(
        with_bounds(layer.select(F.col(key).alias("key"), "shape"))
    )
    with_edges = with_sql_columns(with_area, edges=f"flatten(flatten({edges}))")
    return materialise(with_edges.select("key", "area", "edges", *tiling.BOX_COLUMNS))
