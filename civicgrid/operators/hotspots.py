"""Neighbourhood statistics over per-cell counts.

Cells are neighbours if their shapes share a vertex with exactly equal coordinates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.functions import shapes
from civicgrid.functions.sphere import WORLD_BOUNDS, z_order
from civicgrid.operators.components import with_connected_component
from civicgrid.operators.relational import null_safe_join
from civicgrid.sources.store import materialise, materialise_with_metric

# A vertex shared by more shapes than this is a hub. Its shapes are pre-aggregated, not joined pairwise.
HUB_OUTLINES = 32


def getis_ord(cells: DataFrame, key: str, count: str) -> DataFrame:
    """Return each cell's key, count, ``neighbours``, ``local_<count>`` and Getis-Ord ``score``.

    The score is a z-score: how many standard deviations the cell and its neighbours together lie above
    the layer's mean. It is null if all counts are equal or the neighbourhood is the whole layer.
    """
    cells = _with_cell_vertices(cells, key, count)
    n_cells, mean, stddev = cells.agg(
        F.count("*"), F.avg(count), F.stddev_pop(count)
    ).first()

    # Collapse duplicate shapes into one weighted row so they join to their neighbours only once.
    aggs = (
        F.min(key).alias("id"),
        F.count("*").alias("weight"),
        F.sum(count).alias("total"),
    )
    local_sums = _aggregate_neighbourhoods(
        cells.filter("size(corners) > 0").groupBy("corners").agg(*aggs)
    )

    weight = F.coalesce("weight", F.lit(1))
    total = F.coalesce("total", count)
    variance = F.try_divide(
        weight.cast("double") * (n_cells - weight), F.lit(n_cells - 1)
    )
    score = F.try_divide(
        total - weight * (mean or 0.0), F.sqrt(variance) * (stddev or 0.0)
    )
    return null_safe_join(cells, local_sums, ["corners"]).select(
        key,
        count,
        (weight - 1).cast("int").alias("neighbours"),
        total.alias(f"local_{count}"),
        score.alias("score"),
    )


def find_hotspot_regions(
    cells: DataFrame, key: str, count: str, factor: float = 2.0
) -> DataFrame:
    """Group the cells with at least ``factor`` times the mean count into connected regions.

    Adds ``region_id`` (the region's minimum key), ``region_cells`` and ``region_total``.
    """
    cells = _with_cell_vertices(cells, key, count)
    n_cells, total = cells.agg(F.count("*"), F.sum(count)).first()
    hotspots = cells.filter(
        (F.col(count) > 0) & (F.col(count) >= factor * (total or 0) / max(n_cells, 1))
    )

    # Link each cell to the minimum key at each vertex to connect them without enumerating all pairs.
    vertices = hotspots.select(F.col(key).alias("src"), F.inline("corners"))
    min_keys = vertices.groupBy("x", "y").agg(F.min("src").alias("dst"))
    z_order_key = F.when(WORLD_BOUNDS.contains("x", "y"), z_order("x", "y"))
    edges = null_safe_join(vertices, min_keys, ["x", "y"], "inner").withColumn(
        "place", z_order_key
    )

    members = with_connected_component(hotspots.select(key, count), key, edges)
    regions = members.groupBy("component").agg(
        F.min(key).alias("region_id"),
        F.count("*").alias("region_cells"),
        F.sum(count).alias("region_total"),
    )
    return null_safe_join(members, regions, ["component"]).drop("component")


def _aggregate_neighbourhoods(unique_shapes: DataFrame) -> DataFrame:
    """Sum ``weight`` and ``total`` over each shape and all shapes that share one of its ``corners``."""
    unique_shapes = materialise(unique_shapes)
    vertices = _explode_corners(unique_shapes, "corners")
    hub_counts = vertices.groupBy("corner").count().filter(f"count > {HUB_OUTLINES}")
    hubs, n_hubs = materialise_with_metric(hub_counts.select("corner"))
    if not n_hubs:
        return _sum_touching(vertices, "corners")

    hubs_agg = F.sort_array(F.collect_list("corner")).alias("hubs")
    hubs_by_shape = (
        null_safe_join(vertices, hubs, ["corner"], "inner")
        .groupBy("corners")
        .agg(hubs_agg)
    )
    with_hubs = materialise(null_safe_join(unique_shapes, hubs_by_shape, ["corners"]))
    # Shapes with the same hubs have the same neighbours at those hubs, so join them as one row.
    hub_groups = with_hubs.groupBy("hubs").agg(F.min("id").alias("id"), *_sum_exprs())
    hub_sums = null_safe_join(
        with_hubs.select("corners", "hubs"),
        _sum_touching(_explode_corners(hub_groups, "hubs"), "hubs"),
        ["hubs"],
    )
    non_hub_vertices = null_safe_join(
        _explode_corners(with_hubs, "corners"), hubs, ["corner"], "left_anti"
    )
    non_hub_sums = _sum_touching(
        non_hub_vertices, "corners", "arrays_overlap(a.hubs, b.hubs) IS NOT TRUE"
    )
    return (
        non_hub_sums.unionByName(hub_sums.drop("hubs"))
        .groupBy("corners")
        .agg(*_sum_exprs())
    )


def _explode_corners(df: DataFrame, corners_col: str) -> DataFrame:
    return df.withColumn("corner", F.explode(corners_col))


def _sum_touching(touches: DataFrame, owner: str, only: str = "true") -> DataFrame:
    """Sum ``weight`` and ``total`` per ``owner`` over the distinct owners sharing a ``corner`` with it."""
    neighbours = touches.withColumn("other", F.struct("id", F.xxhash64(owner))).hint(
        "merge"
    )
    pairs = touches.alias("a").join(
        neighbours.alias("b"), F.expr(f"a.corner = b.corner AND {only}")
    )
    unique_pairs = pairs.select(
        f"a.{owner}", "b.other", "b.weight", "b.total"
    ).distinct()
    return unique_pairs.groupBy(owner).agg(*_sum_exprs())


def _sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("weight", "total")]


def _with_cell_vertices(cells: DataFrame, key: str, count: str) -> DataFrame:
    cleaned = cells.withColumn("shape", shapes.clean_shape("shape"))
    vertices = F.sort_array(F.array_distinct(shapes.vertices("shape")))
    return materialise(cleaned.select(key, count, vertices.alias("corners")))
