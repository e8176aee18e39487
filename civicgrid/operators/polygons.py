"""Measuring and repairing polygon layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.functions.sphere import has_coordinates
from civicgrid.operators import tiling
from civicgrid.operators.relational import with_columns_evaluated_once, with_sql_columns


def with_bounds(polygons: DataFrame) -> DataFrame:
    """Clean ``shape`` and add its bounding box as ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    cleaned = with_columns_evaluated_once(polygons, _shape=shapes.clean_shape("shape"))
    with_bbox = with_columns_evaluated_once(cleaned, **shapes.bounds("_shape"))
    return with_bbox.withColumn("shape", F.col("_shape")).drop("_shape")


def explode_rings(polygons: DataFrame) -> DataFrame:
    """Explode ``shape`` into one row per ``ring``, with 1-based ``polygon_no`` and ``ring_no``."""
    parts = polygons.selectExpr(
        "*", "posexplode(shape) AS (polygon_no, _polygon)"
    ).drop("shape")
    rings = parts.selectExpr("*", "posexplode(_polygon) AS (ring_no, ring)").drop(
        "_polygon"
    )
    return with_sql_columns(rings, polygon_no="polygon_no + 1", ring_no="ring_no + 1")


def explode_vertices(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per vertex, with ``x``, ``y`` and a 1-based ``vertex_no``."""
    points = rings.selectExpr("*", "posexplode(ring) AS (vertex_no, _v)").drop("ring")
    return with_sql_columns(points, vertex_no="vertex_no + 1", x="_v.x", y="_v.y").drop(
        "_v"
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode ``ring`` into one row per ``edge``, with a 0-based ``edge_no`` and a ``rising`` flag.

    Zero-length edges are dropped, except a ring's first edge, which may be its only one.
    """
    endpoints = (
        "arrays_zip(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)))"
    )
    start, end = "_ends.ring", "_ends.`1`"
    pairs = rings.selectExpr("*", f"posexplode({endpoints}) AS (edge_no, _ends)").drop(
        "ring"
    )
    return with_sql_columns(
        pairs.filter(f"edge_no = 0 OR {start} != {end}"),
        edge=f"struct({shapes.edge_fields_sql(start, end)})",
        rising=f"{start}.y <= {end}.y",
    ).drop("_ends")


def with_centroid(polygons: DataFrame) -> DataFrame:
    """Add the planar ``area`` of ``shape`` and, if positive, its ``centroid_x`` and ``centroid_y``.

    Shells add to the area and holes subtract from it, regardless of winding order.
    """
    next_vertex = "ring[(i + 1) % size(ring)]"
    edges = f"""transform(ring, (v, i) -> struct(
        v.x - _origin.x AS x1, v.y - _origin.y AS y1,
        {next_vertex}.x - _origin.x AS x2, {next_vertex}.y - _origin.y AS y2))"""
    cross = "(e.x1 * e.y2 - e.x2 * e.y1)"
    zero_moments = "struct(0D AS a, 0D AS x, 0D AS y)"
    ring_moments = f"""aggregate({edges}, {zero_moments},
        (m, e) -> struct(m.a + {cross} AS a,
                         m.x + (e.x1 + e.x2) * {cross} AS x,
                         m.y + (e.y1 + e.y2) * {cross} AS y),
        m -> struct(sign(m.a) * IF(ring_no = 0, 1, -1) AS weight, m))"""
    moments = f"""aggregate(
        flatten(transform(_shape, p -> transform(p, (ring, ring_no) -> {ring_moments}))),
        {zero_moments},
        (total, r) -> struct(total.a + r.weight * r.m.a AS a,
                             total.x + r.weight * r.m.x AS x,
                             total.y + r.weight * r.m.y AS y))"""

    staged = with_columns_evaluated_once(polygons, _shape=shapes.clean_shape("shape"))
    staged = with_columns_evaluated_once(
        staged, _origin=F.get(shapes.vertices("_shape"), 0)
    )
    return with_sql_columns(
        with_columns_evaluated_once(staged, _m=F.expr(moments)),
        area="_m.a / 2",
        centroid_x="IF(_m.a > 0, _origin.x + _m.x / (3 * _m.a), NULL)",
        centroid_y="IF(_m.a > 0, _origin.y + _m.y / (3 * _m.a), NULL)",
    ).drop("_shape", "_origin", "_m")


def repair_polygons(polygons: DataFrame) -> DataFrame:
    """Close and orient the rings of ``shape``, and drop repeated vertices and degenerate rings.

    Shells end up counter-clockwise and holes clockwise. A dropped ring is left as an empty array,
    so the others keep their positions; a dropped shell empties its whole polygon.
    """

    def transform_rings(df: DataFrame, ring_sql: str) -> DataFrame:
        shape = F.expr(
            f"transform(shape, p -> transform(p, (ring, ring_no) -> {ring_sql}))"
        )
        return (
            with_columns_evaluated_once(df, _new=shape)
            .withColumn("shape", F.col("_new"))
            .drop("_new")
        )

    def has_three_distinct_vertices(ring: str) -> str:
        return f"size({ring}) > 2 AND exists({ring}, v -> v != {ring}[0] AND v != {ring}[1])"

    df = polygons.withColumn("shape", shapes.clean_shape("shape"))
    df = transform_rings(df, "filter(ring, (v, i) -> i = 0 OR v != ring[i - 1])")
    df = transform_rings(
        df,
        f"""CASE WHEN NOT ({has_three_distinct_vertices("p[0]")} AND {has_three_distinct_vertices("ring")}) THEN array()
                 WHEN ring[0] = element_at(ring, -1) THEN ring
                 ELSE array_append(ring, ring[0]) END""",
    )
    has_wrong_winding = f"{shapes.signed_area_sql('ring')} * IF(ring_no = 0, 1, -1) < 0"
    return transform_rings(df, f"IF({has_wrong_winding}, reverse(ring), ring)")


def flag_self_intersections(rings: DataFrame, keys: list[str]) -> DataFrame:
    """Add a ``self_crossing`` flag to repaired rings, true if two non-adjacent edges intersect.

    Two edges are compared only if they share a tile sized for the longer one, so a single long edge
    does not force all the short edges to be compared with each other.
    """

    def tile_size_sql(dx: str, dy: str) -> str:
        return f"pow(16, ceil(log(16, greatest(abs({dx}), abs({dy}))))) / 4"

    edge_tile_size = tile_size_sql("v.x - ring[i].x", "v.y - ring[i].y")
    sized_rings = with_sql_columns(
        rings.select(*keys, "ring").filter("size(ring) > 4"),
        last_edge="size(ring) - 2",
        sizes=f"array_distinct(transform(slice(ring, 2, size(ring)), (v, i) -> {edge_tile_size}))",
    )
    edge_bounds = with_sql_columns(
        explode_edges(sized_rings),
        min_x="least(edge.x1, edge.x2)",
        max_x="greatest(edge.x1, edge.x2)",
        min_y="edge.y1",
        max_y="edge.y2",
        own_size=tile_size_sql("edge.x2 - edge.x1", "edge.y2 - edge.y1"),
    )
    join_keys = [*keys, "last_edge", "tile_size", "tile_row", "tile_column"]
    indexed = edge_bounds.withColumn("tile_size", F.col("own_size"))
    probes = edge_bounds.withColumn("tile_size", F.explode("sizes")).filter(
        "tile_size >= own_size"
    )
    indexed, probes = (
        tiling.cover(df).select(*join_keys, "edge_no", "edge")
        for df in (indexed, probes)
    )
    join_condition = " AND ".join(
        [f"a.{name} = b.{name}" for name in join_keys]
        + ["abs(b.edge_no - a.edge_no) BETWEEN 2 AND a.last_edge - 1"]
        + [shapes.edges_intersect_sql("a.edge", "b.edge")]
    )
    intersecting = probes.alias("a").join(
        indexed.alias("b").hint("merge"), F.expr(join_condition), "left_semi"
    )
    flags = intersecting.select(*keys, F.lit(True).alias("self_crossing")).distinct()
    return rings.join(flags, keys, "left").fillna(False, ["self_crossing"])


def profile_layer(layer: DataFrame, name: str, srid: int) -> DataFrame:
    """Return one row with a layer's feature and vertex counts, geometry type and bounding box.

    A layer without a ``shape`` is read as points in ``longitude`` and ``latitude``.
    """
    if "shape" in layer.columns:
        features = with_bounds(layer).withColumn(
            "vertices", F.size(shapes.vertices("shape"))
        )
        geometry_type = F.when(F.max(F.size("shape")) > 1, "MULTIPOLYGON").otherwise(
            "POLYGON"
        )
    else:
        x, y = (
            F.when(has_coordinates(), F.col(axis)) for axis in ("longitude", "latitude")
        )
        bbox = dict(zip(tiling.BOX_COLUMNS, (x, y, x, y)))
        features = layer.withColumns({**bbox, "vertices": x.isNotNull().cast("int")})
        geometry_type = F.lit("POINT")
    return features.agg(
        F.lit(name).alias("layer"),
        F.count("*").alias("features"),
        F.count_if(F.col("vertices") == 0).alias("empty_features"),
        F.coalesce(F.sum("vertices"), F.lit(0)).alias("vertex_count"),
        geometry_type.alias("geometry_type"),
        F.lit(srid).alias("srid"),
        *tiling.bounding_box_aggs(),
    )
