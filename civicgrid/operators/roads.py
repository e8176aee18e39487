"""Travel times and travel areas (isochrones) on a road network."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid import municipality
from civicgrid.functions.sphere import WORLD_BOUNDS, haversine_distance_m, z_order
from civicgrid.operators import proximity
from civicgrid.operators.components import with_connected_component
from civicgrid.operators.outlines import build_cell_outlines
from civicgrid.operators.paths import BLOCK_EDGES, partition_graph, shortest_paths
from civicgrid.operators.relational import null_safe_join
from civicgrid.sources.store import materialise

# Outlines extend up to this far from the road, so partly traversed edges stop short of their end node.
OUTLINE_MARGIN_M = 55.0


@dataclass(frozen=True)
class RoadNetwork:
    """A directed road graph using the ``road_nodes`` and ``road_edges`` schemas.

    Edges with a null or negative travel time are treated as closed. Points snap to the nearest node
    within ``snap_m`` at zero cost. The graph is partitioned once into blocks of ``block_edges``
    edges, which are reused across searches.
    """

    nodes: DataFrame
    edges: DataFrame
    snap_m: float = municipality.ROAD_SNAP_METRES
    block_edges: int = BLOCK_EDGES

    def snap(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest ``node_id`` and ``distance_m``; null if no node is in range."""
        return proximity.with_nearest_target(
            points, self._junctions, "node_id", self.snap_m
        )

    def origins(self, points: DataFrame) -> DataFrame:
        """Snap distinct ``points`` to their nearest ``node_id``, dropping those with none in range."""
        snapped = proximity.find_nearest_targets(
            points, self._junctions, "node_id", self.snap_m
        )
        return materialise(snapped.drop("longitude", "latitude", "distance_m"))

    def reach(self, origins: DataFrame, key: str, max_seconds: int) -> DataFrame:
        """Return each origin's ``key`` with every reachable ``node_id`` and its ``travel_seconds``."""
        sources = origins.select(key, F.col("node_id").alias("source"))
        reachable = null_safe_join(
            sources, self._paths_from(origins, max_seconds), ["source"], "inner"
        )
        return reachable.selectExpr(key, "node AS node_id", "cost AS travel_seconds")

    def reached_points(
        self, points: DataFrame, origins: DataFrame, key: str, max_seconds: int
    ) -> DataFrame:
        """Return one row per point and origin that can reach its node, with ``travel_seconds``."""
        return self.snap(points).join(self.reach(origins, key, max_seconds), "node_id")

    def catchment(
        self, points: DataFrame, origins: DataFrame, max_seconds: int
    ) -> DataFrame:
        """Filter ``points`` to those whose node is reachable from at least one origin.

        Only points within the buffered bounds of the reachable nodes are read and snapped.
        """
        paths = self._paths_from(origins, max_seconds)
        reachable = materialise(paths.selectExpr("node AS node_id").distinct())
        node_positions = self._junctions.join(reachable, "node_id", "left_semi")
        candidates = points.filter(
            proximity.buffered_bounds(node_positions, self.snap_m).contains()
        )
        return null_safe_join(
            self.snap(candidates), reachable, ["node_id"], "left_semi"
        ).select(*points.columns)

    def nearest_origin(self, origins: DataFrame, key: str) -> DataFrame:
        """Label each node with the integer ``key`` of its nearest origin by travel time, or null."""
        sources = origins.selectExpr(f"{key} AS source", "node_id AS node")
        nearest = shortest_paths(self._blocks, sources, nearest_only=True)
        nearest = nearest.selectExpr(
            "node AS node_id", f"source AS {key}", "cost AS travel_seconds"
        )
        return self.nodes.select("node_id").join(nearest, "node_id", "left")

    def islands(self) -> DataFrame:
        """Label each node with the minimum node ID and the size of its connected component."""
        known_nodes = self.nodes.selectExpr("node_id AS dst")
        valid_edges = self._graph("inner").join(known_nodes, "dst", "left_semi")
        components = with_connected_component(
            self.nodes.select("node_id"), "node_id", valid_edges, self.block_edges
        )
        component_stats = components.groupBy("component").agg(
            F.min("node_id").alias("island_id"), F.count("*").alias("island_nodes")
        )
        return null_safe_join(components, component_stats, ["component"]).drop(
            "component"
        )

    def travel_areas(self, origins: DataFrame, key: str, max_seconds: int) -> DataFrame:
        """Return each origin's ``key`` and a valid isochrone ``shape`` around its reachable roads.

        A partly traversed edge is included as far as time allows, but stops short of its end node.
        """
        segments = self._driven_road(
            self._paths_from(origins, max_seconds), max_seconds
        )
        outlines = build_cell_outlines(segments, "source").withColumnRenamed(
            "source", "node_id"
        )
        return null_safe_join(origins, outlines, ["node_id"], "inner").select(
            key, "shape"
        )

    @property
    def _junctions(self) -> DataFrame:
        return proximity.select_as_targets(self.nodes, "node_id")

    @property
    def _open_edges(self) -> DataFrame:
        valid_edges = self.edges.filter("travel_seconds >= 0 AND from_node != to_node")
        by_endpoints = valid_edges.groupBy(
            F.col("from_node").alias("src"), F.col("to_node").alias("dst")
        )
        return by_endpoints.agg(F.min("travel_seconds").alias("cost"))

    @cached_property
    def _blocks(self) -> DataFrame:
        return partition_graph(self._graph("left"), self.block_edges)

    def _graph(self, how: str) -> DataFrame:
        z_order_keys = self.nodes.select(
            F.col("node_id").alias("src"),
            F.when(WORLD_BOUNDS.contains(), z_order()).alias("place"),
        )
        return self._open_edges.join(z_order_keys, "src", how)

    def _positions(self, *column_names: str) -> DataFrame:
        valid_nodes = self.nodes.filter(WORLD_BOUNDS.contains())
        return valid_nodes.select("node_id", "longitude", "latitude").toDF(
            *column_names
        )

    def _paths_from(self, origins: DataFrame, max_seconds: int) -> DataFrame:
        sources = origins.selectExpr("node_id AS source", "node_id AS node")
        return shortest_paths(self._blocks, sources, budget=max_seconds)

    def _driven_road(self, paths: DataFrame, max_seconds: int) -> DataFrame:
        """Return, per ``source``, the traversed segment of each edge leaving a reachable node."""
        out_edges = self._open_edges.join(
            self._positions("dst", "far_lon", "far_lat"), "dst"
        )
        out_edges = out_edges.selectExpr(
            "src AS node", "cost AS edge_cost", "far_lon", "far_lat"
        )
        length_m = haversine_distance_m("lon1", "lat1", "far_lon", "far_lat")
        max_fraction = 1 - OUTLINE_MARGIN_M / F.greatest(
            length_m, F.lit(OUTLINE_MARGIN_M)
        )
        remaining_seconds = max_seconds - F.col("cost")
        fraction = F.least(remaining_seconds / F.col("edge_cost"), max_fraction)
        return (
            paths.join(self._positions("node", "lon1", "lat1"), "node")
            .join(out_edges, "node", "left")
            .withColumn(
                "share",
                F.when(F.col("edge_cost") > remaining_seconds, fraction).otherwise(1),
            )
            .selectExpr(
                "source",
                "lon1",
                "lat1",
                "lon1 + coalesce(pmod(far_lon - lon1 + 180, 360) - 180, 0D) * share AS lon2",
                "lat1 + coalesce(far_lat - lat1, 0D) * share AS lat2",
            )
        )
