"""Planar geometry on nested arrays.

A *shape* is an array of polygons, a polygon an array of rings (shell first, then holes) and a ring
an array of ``x``/``y`` vertices. Rings may be open or closed. An *edge* is a struct of
``x1, y1, x2, y2`` with its lower endpoint first, so that adjacent polygons compute bit-identical
results on a shared boundary and no point can fall inside both.

The functions take column names or SQL expressions as strings. Those ending in ``_sql`` also
return SQL strings, for use inside a lambda.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RING_TYPE = "array<struct<x:double,y:double>>"
SHAPE_TYPE = f"array<array<{RING_TYPE}>>"


def make_point(x: Column, y: Column) -> Column:
    """Build a vertex struct. For geographic coordinates, ``x`` is the longitude."""
    return F.struct(x.alias("x"), y.alias("y"))


def clean_shape(shape: str) -> Column:
    """Replace null parts with empty arrays and drop vertices with null or non-finite values."""
    return F.expr(
        f"""
        transform(coalesce({shape}, array()), polygon ->
            transform(coalesce(polygon, array()), ring ->
                filter(coalesce(ring, array()), v -> abs(v.x) + abs(v.y) < double('inf'))))"""
    )


def closed(shape: str) -> Column:
    """Close every ring of a cleaned shape and drop empty rings and polygons."""
    ring = "IF(size(r) > 1 AND r[0] = element_at(r, -1), r, array_append(r, r[0]))"
    rings = f"transform(filter(polygon, r -> size(r) > 0), r -> {ring})"
    return F.expr(
        f"filter(transform({shape}, polygon -> {rings}), polygon -> size(polygon) > 0)"
    )


def vertices(shape: str) -> Column:
    """Flatten a cleaned shape into a single array of vertices."""
    return F.expr(f"flatten(flatten({shape}))")


def bounds(shape: str) -> dict[str, Column]:
    """Return ``min_x``, ``min_y``, ``max_x`` and ``max_y`` of a cleaned shape; null if empty."""
    return {
        f"{agg}_{axis}": F.expr(f"array_{agg}(flatten(flatten({shape})).{axis})")
        for agg in ("min", "max")
        for axis in "xy"
    }


def degree_bounds(shape: str) -> list[Column]:
    """Return the :func:`bounds` of a shape in degrees, aliased ``min_lon`` through ``max_lat``."""
    names = ("min_lon", "min_lat", "max_lon", "max_lat")
    return [bound.alias(name) for bound, name in zip(bounds(shape).values(), names)]


def reproject(
    shape: Column, project: Callable[[Column, Column], tuple[Column, Column]]
) -> Column:
    """Apply ``project`` to every vertex of the shape."""

    def project_ring(ring: Column) -> Column:
        return F.transform(
            ring, lambda vertex: make_point(*project(vertex["x"], vertex["y"]))
        )

    return F.transform(shape, lambda polygon: F.transform(polygon, project_ring))


def shoelace_terms_sql(ring: str) -> str:
    """Compute twice the signed area of the triangle each edge forms with the ring's first vertex.

    Using that vertex as the origin avoids cancellation error with large projected coordinates.
    """
    origin = f"{ring}[0]"
    next_vertex = f"{ring}[(i + 1) % size({ring})]"
    return f"""transform({ring}, (v, i) ->
        (v.x - {origin}.x) * ({next_vertex}.y - {origin}.y)
        - ({next_vertex}.x - {origin}.x) * (v.y - {origin}.y))"""


def signed_area_sql(ring: str) -> str:
    """Compute the signed area of a ring, positive if it is counter-clockwise.

    Positive and negative terms are summed separately in order of magnitude, so reversing a ring
    exactly negates the result and a symmetric bow-tie polygon gives exactly 0.
    """
    sorted_terms = f"sort_array(transform({shoelace_terms_sql(ring)}, t -> struct(abs(t), t AS term)))"
    return f"""aggregate({sorted_terms}, struct(0D AS gain, 0D AS loss),
        (total, t) -> struct(total.gain + greatest(t.term, 0D) AS gain,
                             total.loss + least(t.term, 0D) AS loss),
        total -> (total.gain + total.loss) / 2)"""


def edge_fields_sql(a: str, b: str) -> str:
    """Return the fields of the edge between two vertices, for use inside ``struct(...)``."""
    is_upward = f"{a}.y <= {b}.y"
    return f"""IF({is_upward}, {a}.x, {b}.x) AS x1, least({a}.y, {b}.y) AS y1,
               IF({is_upward}, {b}.x, {a}.x) AS x2, greatest({a}.y, {b}.y) AS y2"""


def ring_edges_sql(ring: str) -> str:
    """Return the edges of a ring. A degenerate single-point ring keeps one zero-length edge."""
    fields = edge_fields_sql("v", f"{ring}[(i + 1) % size({ring})]")
    return f"""filter(transform({ring}, (v, i) -> struct({fields})),
                      (e, i) -> i = 0 OR e.y1 != e.y2 OR e.x1 != e.x2)"""


def edges(shape: str) -> Column:
    """Return the edges of all rings in a cleaned shape."""
    return F.expr(
        f"flatten(transform(flatten({shape}), ring -> {ring_edges_sql('ring')}))"
    )


def orientation_sql(edge: str, x: str, y: str) -> str:
    """Compute a point's orientation to an edge: positive left, negative right, 0 if collinear."""
    return (
        f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1)"
        f" - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"
    )


def ray_crossing_sql(edge: str, x: str, y: str) -> str:
    """Cast a ray east from the point: 1 if it crosses the edge, 0 if not, null if it starts on it."""
    orientation = orientation_sql(edge, x, y)
    return f"""CASE
        WHEN {y} < {edge}.y1 OR {y} > {edge}.y2 THEN 0
        WHEN {orientation} > 0 THEN int({y} < {edge}.y2)
        WHEN {orientation} < 0
          OR {x} < least({edge}.x1, {edge}.x2) OR {x} > greatest({edge}.x1, {edge}.x2) THEN 0
        END"""


def contains_point_sql(edge_list: str, x: str, y: str) -> str:
    """Test whether the point is strictly inside the edges, using the even-odd rule."""
    return f"(aggregate({edge_list}, 0, (hits, e) -> hits + {ray_crossing_sql('e', x, y)}) % 2 <=> 1)"


def edges_intersect_sql(edge_a: str, edge_b: str) -> str:
    """Test whether two edges intersect or touch."""

    def straddles(line: str, segment: str) -> str:
        start = orientation_sql(line, f"{segment}.x1", f"{segment}.y1")
        end = orientation_sql(line, f"{segment}.x2", f"{segment}.y2")
        return f"sign({start}) * sign({end}) <= 0"

    return f"""({edge_a}.y1 <= {edge_b}.y2 AND {edge_b}.y1 <= {edge_a}.y2
        AND least({edge_a}.x1, {edge_a}.x2) <= greatest({edge_b}.x1, {edge_b}.x2)
        AND least({edge_b}.x1, {edge_b}.x2) <= greatest({edge_a}.x1, {edge_a}.x2)
        AND {straddles(edge_a, edge_b)} AND {straddles(edge_b, edge_a)})"""


def to_wkt(shape: str) -> Column:
    """Serialise a non-empty shape as well-known text (WKT)."""

    def wkt_list_sql(items: str, item_var: str, item_sql: str) -> str:
        return f"concat('(', array_join(transform({items}, {item_var} -> {item_sql}), ', '), ')')"

    ring = wkt_list_sql("ring", "v", "concat_ws(' ', v.x, v.y)")
    polygons = wkt_list_sql(shape, "polygon", wkt_list_sql("polygon", "ring", ring))
    return F.expr(f"concat('MULTIPOLYGON ', {polygons})")
