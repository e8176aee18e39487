"""Standard H3 cell ids from coordinates, as generated code with no join and no Python.

The service region lies in base cell 86 and on one face of the icosahedron, and the usual formula
is written for just that. A longer one serves the whole globe.

Cell centres of one resolution form the lattice ``a + b*w`` on the plane of an icosahedron face,
``w`` being the unit vector at 120 degrees. Two resolutions up, the lattice is the same but seven
times wider. So ``a`` and ``b`` modulo 7 give a cell's last two digits, and an exact division by 7
gives its grandparent.
"""

import itertools
import math
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.functions.cell_ids import (
    BASE_CELL_OFFSET,
    MAX_RESOLUTION,
    get_centre_cell,
    get_digit_offset,
)
from civicgrid.functions.icosahedron import (
    BASE_SPACING,
    FACE_AZIMUTH,
    HEXAGON_DIGITS,
    HOME_FACE,
    base_cell_at,
    face_frames,
)
from civicgrid.functions.numbers import sql_double
from civicgrid.functions.shapes import make_point
from civicgrid.functions.sphere import WORLD_BOUNDS
from civicgrid.operators.relational import with_columns_evaluated_once, with_sql_columns

# The turn of the odd resolutions' axes.
ODD_RESOLUTION_ROTATION = math.asin(math.sqrt(3 / 28))

# The service region's base cell, its place on the home face, and the face of its other half.
BASE_CELL = 86
BASE_CELL_POSITION = (0, -1)
FAR_SIDE_FACE = 13

# The step (a, b) from a parent's centre to its child, for the digits 0 to 6.
DIGIT_STEPS = ((0, 0), (-1, -1), (0, 1), (-1, 0), (1, 0), (0, -1), (1, 1))

# The steps from a cell's centre to its corners, counter-clockwise, in thirds.
CORNER_THIRDS = ((2, 1), (1, 2), (-1, 1), (-2, -1), (-1, -2), (1, -1))

# No point of a square is further from its middle, along a lattice axis, than this many sides.
_MAX_STRETCH = 1.3

# A lattice point travels as one number, a * 2**32 + b. Moving the origin by this many base cells
# along both axes keeps a and b positive.
_ORIGIN_SHIFT = 8
_UNPACKED_COORDS_SQL = ("shiftright(_point, 32)", f"_point % {2**32}")

# The base cell of a point on a face is at most this many steps from its centre along each axis.
_FACE_REACH = 2


def with_h3_cell(
    points: DataFrame,
    name: str,
    resolution: int,
    where: Column | None = None,
    lon: str = "longitude",
    lat: str = "latitude",
    worldwide: bool = False,
) -> DataFrame:
    """Add the numeric id of each point's cell as column ``name``.

    Rows that fail ``where`` get null and skip the arithmetic. Unless ``worldwide``, so do points
    beyond the service region's half of its base cell; they never get an id that merely looks right.
    """
    if not 0 <= resolution <= MAX_RESOLUTION:
        raise ValueError(f"H3 resolutions run from 0 to {MAX_RESOLUTION}.")
    wanted = (
        WORLD_BOUNDS.contains(lon, lat)
        if where is None
        else where & WORLD_BOUNDS.contains(lon, lat)
    )
    staged = with_sql_columns(
        _project_to_face(
            points, F.when(wanted, F.col(lon)), F.when(wanted, F.col(lat)), worldwide
        ),
        _point=_nearest_centre_sql(resolution),
        _id=f"{get_centre_cell(0 if worldwide else BASE_CELL, resolution)}L",
    )

    offsets, digit_pairs = (
        f"array({', '.join(column)})" for column in zip(*_build_grandchild_table())
    )
    for level in range(resolution + resolution % 2, 0, -2):
        # Resolution 15 is worked out as its centre child, whose own digit has no place in the id.
        digits = f"shiftright(shiftleft(get({digit_pairs}, _child), {get_digit_offset(level - 1)}), 3)"
        staged = with_sql_columns(
            with_sql_columns(
                staged, _child="int(shiftright(_point, 32) % 7 * 7 + _point % 7)"
            ),
            _point=f"(_point - get({offsets}, _child)) div 7",
            _id=f"_id | {digits}",
        )

    base = _pack_coords(*BASE_CELL_POSITION) + _pack_coords(
        _ORIGIN_SHIFT, _ORIGIN_SHIFT
    )
    cell = (
        _apply_base_cell() if worldwide else F.expr(f"IF(_point = {base}L, _id, NULL)")
    )
    scratch = ("_face", "_east", "_north", "_point", "_child", "_id")
    return with_columns_evaluated_once(staged, **{name: cell}).drop(*scratch)


def cells_in_tiles(tiles: DataFrame, resolution: int) -> DataFrame:
    """Each ``cell`` of some ground, with its ``longitude``, ``latitude`` and ``shape``.

    The ground is given as distinct squares of ``tile_size`` degrees, by ``tile_column`` and
    ``tile_row``. A cell comes from the one square that holds its centre, so none is listed twice.
    """
    azimuth = FACE_AZIMUTH - ODD_RESOLUTION_ROTATION * (resolution % 2)
    spacing = BASE_SPACING / math.sqrt(7) ** resolution
    # The lattice's two steps on the face, each as its way east and north.
    (a_east, a_north), (b_east, b_north) = (
        (spacing * math.sin(bearing), spacing * math.cos(bearing))
        for bearing in (azimuth, azimuth - math.radians(120))
    )

    def in_degrees(da: Column | int, db: Column | int) -> tuple[Column, Column]:
        # Whole thirds, so that neighbours compute bit-identical corners.
        a = (3 * F.col("_a") + da) / 3
        b = (3 * F.col("_b") + db) / 3
        return _unproject_from_face(a * a_east + b * b_east, a * a_north + b * b_north)

    middle = [
        (F.col(name) + 0.5) * F.col("tile_size") for name in ("tile_column", "tile_row")
    ]
    east = F.col("_east")
    north = F.col("_north")
    area = a_east * b_north - a_north * b_east
    reach = F.ceil(F.radians("tile_size") * (_MAX_STRETCH / spacing))
    lattice = _project_to_face(tiles, *middle)
    along = {
        "_a": east * b_north - north * b_east,
        "_b": north * a_east - east * a_north,
    }
    for name, steps in along.items():
        nearest = F.floor(steps / area + 0.5)
        lattice = lattice.withColumn(
            name, F.explode(F.sequence(nearest - reach, nearest + reach))
        )

    centres = with_columns_evaluated_once(
        lattice, **dict(zip(("longitude", "latitude"), in_degrees(0, 0)))
    ).filter(
        "tile_column = floor(longitude / tile_size) AND tile_row = floor(latitude / tile_size)"
    )
    corners = F.lit([list(corner) for corner in (*CORNER_THIRDS, CORNER_THIRDS[0])])
    ring = F.transform(
        corners, lambda corner: make_point(*in_degrees(corner[0], corner[1]))
    )
    cells = with_h3_cell(
        centres.select("_a", "_b", "longitude", "latitude"), "cell", resolution
    )
    return cells.select(
        "cell", "longitude", "latitude", F.array(F.array(ring)).alias("shape")
    )


def _unproject_from_face(east: Column, north: Column) -> tuple[Column, Column]:
    """The longitude and latitude of a point on the home face: the inverse of :func:`_on_face`."""
    x, y, z = (
        c + east * e + north * n for c, e, n in face_frames()[HOME_FACE].T.tolist()
    )
    return F.degrees(F.atan2(y, x)), F.degrees(F.atan2(z, F.hypot(x, y)))


def _project_to_face(
    points: DataFrame, lon: Column, lat: Column, worldwide: bool = False
) -> DataFrame:
    """Add ``_east`` and ``_north``: the gnomonic projection on the home or nearest ``_face``."""

    def dot(factors: Iterable[str]) -> str:
        return f"({' + '.join(f'{factor} * _{axis}' for factor, axis in zip(factors, 'xyz'))})"

    def by_face(row: int, axis: int) -> str:
        return f"get(array({', '.join(frame[row][axis] for frame in frames)}), _face)"

    frames = [
        [list(map(sql_double, row)) for row in frame]
        for frame in face_frames().tolist()
    ]
    angles = with_columns_evaluated_once(
        points, _lon=F.radians(lon), _lat=F.radians(lat)
    )
    vector = with_sql_columns(
        angles, _x="cos(_lat) * cos(_lon)", _y="cos(_lat) * sin(_lon)", _z="sin(_lat)"
    )
    if worldwide:
        depths = f"array({', '.join(dot(centre) for centre, *_ in frames)})"
        nearest = F.expr(f"int(array_position({depths}, array_max({depths})) - 1)")
        vector = with_columns_evaluated_once(vector, _face=nearest)
        least_depth = "0.5D"
        depth, east, north = (
            dot(by_face(row, axis) for axis in range(3)) for row in range(3)
        )
    else:
        least_depth = f"greatest(0.5D, {dot(frames[FAR_SIDE_FACE][0])})"
        depth, east, north = map(dot, frames[HOME_FACE])
    facing = with_sql_columns(
        vector, _depth=f"IF({depth} >= {least_depth}, {depth}, NULL)"
    )
    projected = with_sql_columns(
        facing, _east=f"{east} / _depth", _north=f"{north} / _depth"
    )
    return projected.drop("_lon", "_lat", "_x", "_y", "_z", "_depth")


def _apply_base_cell() -> Column:
    """``_id`` with the base cell at ``_point`` of ``_face``, and its digits turned to suit that."""
    places = 2 * _FACE_REACH + 1
    a, b = (
        f"({part} - {_ORIGIN_SHIFT - _FACE_REACH})" for part in _UNPACKED_COORDS_SQL
    )
    entry = (
        f"get({_base_cell_table_sql()}, int((_face * {places} + {a}) * {places} + {b}))"
    )
    digits = f"right(conv(_id, 10, 8), {MAX_RESOLUTION})"
    turns = f"get({entry}, 1 + int(left(ltrim('0', {digits}) || '0', 1)) % 7)"
    around = "".join(map(str, HEXAGON_DIGITS))
    turned = f"translate({digits}, '{around}', substr('{around * 2}', {turns} + 1, 6))"
    header = f"shiftleft(shiftright(_id, {BASE_CELL_OFFSET}) + get({entry}, 0), {BASE_CELL_OFFSET})"
    return F.expr(f"{header} + bigint(conv({turned}, 8, 10))")


@cache
def _base_cell_table_sql() -> str:
    """SQL for a constant array with the base cell and the turns for each face and lattice point."""
    near = range(-_FACE_REACH, _FACE_REACH + 1)
    every_place = itertools.product(
        range(len(face_frames())), itertools.product(near, near)
    )
    entries = [
        [number, *turns]
        for number, turns in itertools.starmap(base_cell_at, every_place)
    ]
    return f"from_json('{entries}', 'array<array<int>>')"


def _nearest_centre_sql(resolution: int) -> str:
    """The packed lattice point nearest to a point; for odd resolutions, its centre child.

    It follows from the number of half-spacings passed along each of the lattice's three axes.
    """
    odd = resolution % 2
    azimuth = FACE_AZIMUTH - ODD_RESOLUTION_ROTATION * odd
    scale = 2 * math.sqrt(7) ** resolution / BASE_SPACING

    def passed(axis_degrees: int) -> str:
        bearing = azimuth - math.radians(axis_degrees)
        east = sql_double(scale * math.sin(bearing))
        north = sql_double(scale * math.cos(bearing))
        return f"floor({east} * _east + {north} * _north)"

    a = f"floor(({passed(0)} + {passed(60)} + 2) / 3)"
    b = f"floor(({passed(120)} + {passed(60)} + 2) / 3)"
    per_a, per_b = (
        _pack_coords(*(_centre_child(*unit) if odd else unit))
        for unit in ((1, 0), (0, 1))
    )
    origin = _pack_coords(_ORIGIN_SHIFT, _ORIGIN_SHIFT) * 7 ** ((resolution + odd) // 2)
    return f"{a} * {per_a}L + {b} * {per_b}L + {origin}L"


def _build_grandchild_table() -> list[tuple[str, str]]:
    """The packed offset and the two digits of a cell's 49 grandchildren, in order of remainder."""
    by_remainder = {}
    for (first, step), (second, (da, db)) in itertools.product(
        enumerate(DIGIT_STEPS), repeat=2
    ):
        a, b = _centre_child(*step)
        offset = _pack_coords(a + da, b + db)
        by_remainder[(a + da) % 7, offset % 7] = (
            f"{offset}L",
            f"{first << 3 | second}L",
        )
    return [by_remainder[remainder] for remainder in sorted(by_remainder)]


def _centre_child(a: int, b: int) -> tuple[int, int]:
    """A lattice point of an odd resolution on the next finer lattice: times ``3 + w``."""
    return 3 * a - b, a + 2 * b


def _pack_coords(a: int, b: int) -> int:
    return a * 2**32 + b
