"""Build a valid shape around a group of line segments by outlining the grid cells they touch."""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicgrid.functions.numbers import sql_double
from civicgrid.functions.shapes import SHAPE_TYPE
from civicgrid.functions.sphere import MEAN_EARTH_RADIUS_M
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

# Grid vertices and cells are encoded as complex numbers, so a left turn is a multiplication by 1j.
_CELL_EDGES = ((0, 1), (1, 1j), (1 + 1j, -1), (1j, -1j))


def build_cell_outlines(
    segments: DataFrame, key: str, cell_m: float = 25.0
) -> DataFrame:
    """Return one row per ``key`` with a ``shape`` that strictly contains its segments.

    A segment runs from ``lon1``, ``lat1`` to ``lon2``, ``lat2``. The shape buffers the segments by
    about ``cell_m`` and includes any area they enclose. Its rings are simple, closed and
    counter-clockwise. Each UDF call receives only the distinct grid vertices of one key.
    """
    cell_deg = math.degrees(cell_m / MEAN_EARTH_RADIUS_M)
    n_steps = f"(floor(greatest(abs(lon2 - lon1), abs(lat2 - lat1)) / {sql_double(cell_deg)}) + 1)"
    nearest_vertex = (
        f"floor(({axis}1 + ({axis}2 - {axis}1) * step / {n_steps}) / {sql_double(cell_deg)} + 0.5D) AS {name}"
        for axis, name in (("lon", "x"), ("lat", "y"))
    )
    points = segments.selectExpr("*", f"explode(sequence(0L, {n_steps})) AS step")
    grid_vertices = points.selectExpr(key, *nearest_vertex).distinct()

    def build_outline(group: pa.Table) -> pa.Table:
        vertices = group["x"].to_numpy() + 1j * group["y"].to_numpy()
        cells = {
            vertex - offset for vertex in vertices.tolist() for offset, _ in _CELL_EDGES
        }
        shape = [
            [[{"x": v.real, "y": v.imag} for v in ring * cell_deg]]
            for ring in _extract_exterior_rings(cells)
        ]
        return pa.table({key: group[key][:1], "shape": [shape]})

    schema = f"{key} {dict(segments.dtypes)[key]}, shape {SHAPE_TYPE}"
    return grid_vertices.groupBy(key).applyInArrow(build_outline, schema)


def _extract_exterior_rings(cells: set[complex]) -> list[np.ndarray]:
    """Return the outermost rings around the cells, with collinear vertices removed."""
    rings = []
    for boundary in map(np.array, _trace_boundary_rings(cells)):
        corners = boundary[2 * boundary != np.roll(boundary, 1) + np.roll(boundary, -1)]
        ring = np.append(corners, corners[0])
        if (np.diff(ring.imag) * ring.real[:-1]).sum() > 0:
            rings.append(ring)

    def encloses(outer: np.ndarray, ring: np.ndarray) -> bool:
        test_point = ring[0] + np.sign(ring[1] - ring[0]) * (0.5 + 0.5j)
        return (
            np.diff(outer.imag > test_point.imag) & (outer.real[1:] > test_point.real)
        ).sum() % 2 == 1

    return [
        ring for ring in rings if sum(encloses(other, ring) for other in rings) == 1
    ]


def _trace_boundary_rings(cells: set[complex]) -> Iterator[list[complex]]:
    """Yield simple boundary rings with the cells on their left. Diagonal neighbours are not merged."""
    out_edges = defaultdict(list)
    for cell in cells:
        for offset, direction in _CELL_EDGES:
            if cell - 1j * direction not in cells:
                out_edges[cell + offset].append(direction)
    for start in sorted(out_edges, key=lambda vertex: (vertex.real, vertex.imag)):
        path, heading = {start: None}, 0
        while directions := out_edges[vertex := next(reversed(path))]:
            heading = heading * 1j if heading * 1j in directions else directions[0]
            directions.remove(heading)
            vertex += heading
            if vertex in path:
                ring = [path.popitem()[0]]
                while ring[-1] != vertex:
                    ring.append(path.popitem()[0])
                yield ring[::-1]
            path[vertex] = None
