"""Brute-force reference implementations of the spatial and graph operators."""

import heapq
import itertools
import math
from collections import defaultdict
from fractions import Fraction

Point = tuple[float, float]


def corners(ring: list[dict] | None) -> list[Point]:
    points = ((v["x"], v["y"]) for v in ring or [] if v)
    return [p for p in points if all(c is not None and math.isfinite(c) for c in p)]


def sides(points: list[Point]) -> list[tuple[Point, Point]]:
    return list(zip(points, points[1:] + points[:1]))


def turn(a: Point, b: Point, c: Point) -> Fraction:
    (ax, ay), (bx, by), (cx, cy) = (map(Fraction, p) for p in (a, b, c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def area(points: list[Point]) -> Fraction:
    return sum((turn((0, 0), a, b) for a, b in sides(points)), Fraction(0)) / 2


def is_on_segment(p: Point, a: Point, b: Point) -> bool:
    return min(a, b) <= p <= max(a, b) and turn(a, b, p) == 0


def contains(multipolygon: list | None, p: Point) -> bool:
    edges = [
        edge
        for polygon in multipolygon or []
        for ring in polygon
        for edge in sides(corners(ring))
    ]
    candidate_edges = [
        (a, b) for a, b in edges if min(a[1], b[1]) <= p[1] <= max(a[1], b[1])
    ]
    if any(is_on_segment(p, a, b) for a, b in candidate_edges):
        return False
    crossing_edges = [
        (a, b) for a, b in candidate_edges if (a[1] > p[1]) != (b[1] > p[1])
    ]
    return sum((turn(a, b, p) > 0) == (b[1] > a[1]) for a, b in crossing_edges) % 2 == 1


def is_self_intersecting(closed_ring: list[Point]) -> bool:
    edges = list(itertools.pairwise(closed_ring))
    for (i, (a, b)), (j, (c, d)) in itertools.combinations(enumerate(edges), 2):
        if (
            j - i in (1, len(edges) - 1)
            or max(a, b) < min(c, d)
            or max(c, d) < min(a, b)
        ):
            continue
        if turn(a, b, c) * turn(a, b, d) < 0 and turn(c, d, a) * turn(c, d, b) < 0:
            return True
        if (
            is_on_segment(a, c, d)
            or is_on_segment(b, c, d)
            or is_on_segment(c, a, b)
            or is_on_segment(d, a, b)
        ):
            return True
    return False


def repair_ring(ring: list[dict], is_shell: bool) -> list[Point]:
    points = [point for point, _ in itertools.groupby(corners(ring))]
    if len(set(points)) < 3:
        return []
    if points[0] != points[-1]:
        points.append(points[0])
    return points[::-1] if area(points) * (1 if is_shell else -1) < 0 else points


def clipped_area(points: list[Point], clip_ring: list[Point]) -> float:
    """Return the area of a ring clipped to the convex ``clip_ring`` (Sutherland-Hodgman)."""
    for a, b in sides(clip_ring if area(clip_ring) > 0 else clip_ring[::-1]):
        clipped = []
        for p, q in sides(points):
            dp, dq = (
                (b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0])
                for x, y in (p, q)
            )
            if dp >= 0:
                clipped.append(p)
            if dp * dq < 0:
                clipped.append(
                    tuple(u + (v - u) * dp / (dp - dq) for u, v in zip(p, q))
                )
        points = clipped
    return abs(float(area(points)))


def haversine_metres(a: Point, b: Point) -> float:
    dlon = math.radians(a[0] - b[0])
    dlat = math.radians(a[1] - b[1])
    cos_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    haversine = math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlon / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1, math.sqrt(haversine)))


def find_shortest_paths(
    edges: list[tuple], sources: list[tuple], max_cost: float = math.inf
) -> dict:
    """Return the minimum ``(cost, source)`` per node reached from the ``(source, node)`` pairs."""
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    shortest = {}
    queue = sorted((0, source, node) for source, node in sources)
    while queue:
        cost, source, node = heapq.heappop(queue)
        if node not in shortest and cost <= max_cost:
            shortest[node] = (cost, source)
            for dst, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, source, dst))
    return shortest


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    undirected_edges = [(a, b, 0) for a, b in edges] + [(b, a, 0) for a, b in edges]
    return {
        node: root
        for node, (_, root) in find_shortest_paths(
            undirected_edges, zip(nodes, nodes)
        ).items()
    }
