import os
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pytest

from civicgrid.operators.components import with_connected_component
from civicgrid.operators.outlines import build_cell_outlines
from civicgrid.operators.paths import PartitionedGraph, partition_graph, shortest_paths
from civicgrid.operators.roads import RoadNetwork
from civicgrid.plans import roads, roads_sql
from tests import brute_force
from tests.support import (
    assert_rows,
    data_dir,
    make_dataframe,
    records,
    ring,
    rows,
    run_sql,
)

EDGE_SCHEMA = "src bigint, dst bigint, cost int, place bigint"


@pytest.fixture(scope="module")
def tangle():
    """Build a long chain with shortcuts, a hub, self-loops, parallel edges and zero-cost edges."""
    rng = random.Random(5)
    edges = [
        (n, n + step, rng.randrange(6)) for n in range(120) for step in (1, -1, 2, 0, 1)
    ]
    edges += [(60, rng.randrange(120), 25) for _ in range(100)]
    return edges, [(7, 3), (5, 3), (9, 60), (8, 110), (6, 999)]


def paths(spark, edges, sources, **options):
    edges_df = make_dataframe(spark, [(*edge, edge[0]) for edge in edges], EDGE_SCHEMA)
    sources = make_dataframe(spark, sources, "source bigint, node bigint")
    return shortest_paths(
        partition_graph(edges_df, block_edges=180), sources, **options
    )


def get_traversable_edges() -> list[tuple]:
    edges = [
        (e["from_node"], e["to_node"], e["travel_seconds"])
        for e in records("road_edges")
    ]
    return [edge for edge in edges if edge[2] is not None and edge[2] >= 0]


def test_shortest_paths_within_budget_cross_blocks(spark, tangle, monkeypatch):
    monkeypatch.setattr("civicgrid.operators.paths.SOURCES_PER_TASK", 2)
    monkeypatch.setattr("civicgrid.operators.paths.MAX_UNMERGED", 1)
    edges, sources = tangle
    expected = [
        (source_id, node, cost)
        for source in sources
        for node, (cost, source_id) in brute_force.find_shortest_paths(
            edges, [source], 30
        ).items()
    ]
    assert any(cost == 30 for *_, cost in expected)
    assert_rows(paths(spark, edges, sources, budget=30), expected)


def test_nearest_source_crosses_blocks_and_breaks_ties(spark, tangle):
    expected = [
        (s, node, cost)
        for node, (cost, s) in brute_force.find_shortest_paths(*tangle).items()
    ]
    assert_rows(paths(spark, *tangle, nearest_only=True), expected)


def test_bounded_search_prunes_blocks_and_deletes_intermediate_files(
    spark, monkeypatch
):
    chain_df = make_dataframe(
        spark, [(n, n + 1, 1, n) for n in range(1000)], EDGE_SCHEMA
    )
    edge_counts = []
    seed_files = []
    original_entered_by = PartitionedGraph.entered_by

    def spy_entered_by(graph, seeds):
        edges_df = original_entered_by(graph, seeds)
        edge_counts.append(edges_df.count())
        seed_files.append(seeds.inputFiles())
        return edges_df

    monkeypatch.setattr(PartitionedGraph, "entered_by", spy_entered_by)
    source_df = make_dataframe(spark, [(0, 0)], "source bigint, node bigint")
    assert (
        shortest_paths(
            partition_graph(chain_df, block_edges=10), source_df, budget=15
        ).count()
        == 16
    )
    assert max(edge_counts) < 30
    assert seed_files[0] and not any(
        os.path.exists(urlparse(f).path) for f in seed_files[0]
    )


def test_shortest_paths_without_edges(spark):
    assert_rows(paths(spark, [], [(1, 2)]), [(1, 2, 0)])


@pytest.mark.parametrize("places_help", [True, False])
def test_connected_components_of_long_chains_and_star_graph(spark, places_help):
    rng = random.Random(6)
    nodes = rng.sample(range(-5000, 5000), 1500)
    node_pairs = [
        (a, b) for n, (a, b) in enumerate(zip(nodes[:1000], nodes[1:])) if n % 400
    ]
    node_pairs += [(nodes[1100], leaf) for leaf in nodes[1100:1450]]
    edges = [
        (a, b, 0, n if places_help else None) for n, (a, b) in enumerate(node_pairs)
    ]
    nodes_df = make_dataframe(spark, [(node,) for node in nodes], "id bigint")

    actual = dict(
        rows(
            with_connected_component(
                nodes_df,
                "id",
                make_dataframe(spark, edges, EDGE_SCHEMA),
                block_edges=300,
            )
        )
    )
    expected = brute_force.find_connected_components(nodes, node_pairs)
    label_pairs = {(actual[node], expected[node]) for node in nodes}
    assert len(label_pairs) == len(set(actual.values())) == len(set(expected.values()))


def test_road_network_handles_closed_edges_and_unknown_nodes(spark):
    nodes_df = make_dataframe(
        spark, [(n, -27.0, 20.0) for n in (1, 2, 3, 4)], "road_nodes"
    )
    edges = [(1, 99, 5), (99, 2, 0), (1, 3, None), (1, 4, -1), (4, 3, 0), (2, 2, 0)]
    edges = make_dataframe(
        spark, [(n, a, b, None, s) for n, (a, b, s) in enumerate(edges)], "road_edges"
    )
    network = RoadNetwork(nodes_df, edges)
    origins_df = make_dataframe(spark, [(7, 1), (8, 1)], "id bigint, node_id bigint")
    expected = [
        (key, *node_cost) for key in (7, 8) for node_cost in ((1, 0), (99, 5), (2, 5))
    ]
    assert_rows(network.reach(origins_df, "id", 5), expected)
    assert_rows(network.islands(), [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 3, 2)])


def test_nearest_centre_by_road(spark):
    nearest_by_node = brute_force.find_shortest_paths(
        get_traversable_edges(), rows(run_sql(roads_sql.SUBURB_ORIGINS, data_dir()))
    )
    nodes = [node["node_id"] for node in records("road_nodes")]
    expected = [
        (node, *nearest_by_node.get(node, (None, None))[::-1]) for node in nodes
    ]
    assert_rows(roads.nearest_centre_by_road(spark, data_dir()), expected)


def test_road_islands_match_brute_force_connected_components(spark):
    nodes = [node["node_id"] for node in records("road_nodes")]
    component_by_node = brute_force.find_connected_components(
        nodes, [edge[:2] for edge in get_traversable_edges()]
    )
    sizes = Counter(component_by_node.values())
    expected = [
        (node, component, sizes[component])
        for node, component in component_by_node.items()
    ]
    assert_rows(roads.road_islands(spark, data_dir()), expected)


def test_isochrones_contain_all_reachable_nodes_with_few_false_positives(spark):
    folder = data_dir("sf0.1")
    reachable = defaultdict(set)
    node_coords = {
        n["node_id"]: (n["longitude"], n["latitude"])
        for n in records("road_nodes", "sf0.1")
    }
    for suburb, node, _ in rows(run_sql(roads_sql.ROAD_REACH, folder)):
        reachable[suburb].add(node)
    areas = roads.isochrone_polygons(spark, folder).collect()
    assert len(areas) == len(reachable)
    for area in areas:
        outline = [
            (float(x), float(y))
            for x, y in re.findall(r"([-\d.]+) ([-\d.]+)", area.wkt)
        ]
        assert outline[0] == outline[-1] and len(set(outline)) == len(outline) - 1
        shape = [[ring(*outline)]]
        in_lon_range = (
            n for n, (lon, _) in node_coords.items() if area.min_x < lon < area.max_x
        )
        in_bbox = (
            n for n in in_lon_range if area.min_y < node_coords[n][1] < area.max_y
        )
        enclosed = {n for n in in_bbox if brute_force.contains(shape, node_coords[n])}
        assert reachable[area.suburb_id] <= enclosed
        assert len(reachable[area.suburb_id]) >= 0.75 * len(enclosed)


def test_outlines_of_scattered_segments_are_simple_and_not_nested(spark):
    rng = random.Random(7)
    points = [
        (key, rng.random() / 200, rng.random() / 200)
        for key in range(4)
        for _ in range(110)
    ]
    boundary_edges = brute_force.sides(
        [(-0.002, -0.002), (0.007, -0.002), (0.007, 0.007), (-0.002, 0.007)]
    )
    segments = [(*point, *point[1:]) for point in points] + [
        (0, *a, *b) for a, b in boundary_edges
    ]
    schema = "id int, lon1 double, lat1 double, lon2 double, lat2 double"
    shapes = dict(
        rows(build_cell_outlines(make_dataframe(spark, segments, schema), "id"))
    )
    assert len(shapes[0]) == 1 and len(shapes[1]) > 1
    assert all(brute_force.contains(shapes[key], (x, y)) for key, x, y in points)
    for (shell,) in (polygon for shape in shapes.values() for polygon in shape):
        vertices = brute_force.corners(shell)
        assert brute_force.area(vertices) > 0 and not brute_force.is_self_intersecting(
            vertices
        )
