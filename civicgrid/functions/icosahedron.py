"""H3 icosahedron geometry, as small lookup tables for the cell expressions.

Each icosahedron face has a lattice ``a + b*w``, where ``w`` is the unit vector at 120 degrees.
The face's corners are at (2, 0), (0, 2) and (-2, -2). The lattice points are the 122 base cells,
numbered from north to south, and a cell's digits follow the axes of its base cell's home face.
"""

import itertools
import math
from functools import cache

import numpy as np

from civicgrid.functions.cell_ids import PENTAGON_BASE_CELLS

# The face containing the service region, with its centre and first-axis azimuth in radians.
HOME_FACE = 9
FACE_LATITUDE = -0.230961644455383637
FACE_LONGITUDE = 0.506495587332349035
FACE_AZIMUTH = 3.003214169499538391

# The spacing of resolution-0 cell centres on a face.
BASE_SPACING = 0.381966011250105

# Base cell numbers of each face's corners, in four bands of five faces from north to south.
FACE_BANDS = (
    ((4, 49, 24), (4, 24, 14), (4, 14, 38), (4, 38, 58), (4, 58, 49)),
    ((83, 24, 49), (63, 14, 24), (72, 38, 14), (97, 58, 38), (107, 49, 58)),
    ((24, 83, 63), (14, 63, 72), (38, 72, 97), (58, 97, 107), (49, 107, 83)),
    ((117, 63, 83), (117, 72, 63), (117, 97, 72), (117, 107, 97), (117, 83, 107)),
)
# Home face assignments: the edge base cells each face owns (per band), then the polar pentagons.
EDGE_CELLS_AT_HOME = (((1, 1), (-1, 0)), ((0, -1),), ((1, 1),), ((-1, 0), (0, -1)))
POLAR_HOMES = {4: 0, 117: 19}

# Direction digits in counter-clockwise order from the first axis, for hexagons and pentagons.
HEXAGON_DIGITS = (4, 6, 2, 3, 1, 5)
PENTAGON_DIGITS = (4, 6, 2, 3, 5)

_FACE_CORNERS = tuple(itertools.chain.from_iterable(FACE_BANDS))
_CORNER_COORDS = ((2, 0), (0, 2), (-2, -2))
_INNER_COORDS = ((0, 0), (1, 0), (0, 1), (-1, -1))
# The direction digit that points from each corner into the face.
_INWARD_DIGITS = (3, 5, 6)


@cache
def face_frames() -> np.ndarray:
    """Return each face's centre and the unit vectors matching east and north on ``HOME_FACE``."""
    lon, lat = FACE_LONGITUDE, FACE_LATITUDE
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = np.array([-math.sin(lon), math.cos(lon), 0])
    home_frame = np.array([centre, east, np.cross(centre, east)])

    corners = {
        n: _lattice_to_unit_vector(home_frame, coords)
        for n, coords in zip(_FACE_CORNERS[HOME_FACE], _CORNER_COORDS)
    }
    while len(corners) < len(PENTAGON_BASE_CELLS):
        for known, other in itertools.permutations(map(set, _FACE_CORNERS), 2):
            if known <= corners.keys() and len(known & other) == 2:
                normal = _normalise(np.cross(*(corners[n] for n in known & other)))
                opposite = corners[min(known - other)]
                corners.setdefault(
                    min(other - known), opposite - 2 * (opposite @ normal) * normal
                )

    def get_corner_matrix(face: tuple[int, ...]) -> np.ndarray:
        return np.array([corners[n] for n in face])

    frame_in_corner_basis = home_frame @ np.linalg.inv(
        get_corner_matrix(_FACE_CORNERS[HOME_FACE])
    )
    return np.array(
        [frame_in_corner_basis @ get_corner_matrix(face) for face in _FACE_CORNERS]
    )


def base_cell_at(face: int, place: tuple[int, int]) -> tuple[int, list[int]]:
    """Return the base cell at a lattice point and the rotations that map digits to its home face.

    Rotations are counted in 60-degree counter-clockwise steps and indexed by a cell's leading
    non-zero digit. They vary by digit only for pentagons, which lack one direction.
    """
    centres, home_faces = _compute_base_cells()
    base_cell = int(
        np.argmax(centres @ _lattice_to_unit_vector(face_frames()[face], place))
    )

    def angle_from_home_face(vectors: np.ndarray) -> float:
        start, end = (
            np.cross(centres[base_cell], vectors[n])
            for n in (home_faces[base_cell], face)
        )
        return math.degrees(
            math.atan2(np.cross(start, end) @ centres[base_cell], start @ end)
        )

    if base_cell not in _FACE_CORNERS[face]:
        first_axes = [0, math.sin(FACE_AZIMUTH), math.cos(FACE_AZIMUTH)] @ face_frames()
        return base_cell, [round(angle_from_home_face(first_axes) / 60) % 6] * 7

    inward = _INWARD_DIGITS[_FACE_CORNERS[face].index(base_cell)]
    face_offset = round(angle_from_home_face(face_frames()[:, 0]) / 72)
    steps = (
        PENTAGON_DIGITS.index(_INWARD_DIGITS[0])
        + face_offset
        - PENTAGON_DIGITS.index(inward)
    )
    rotations = [0] * 7
    for digit in HEXAGON_DIGITS:
        pentagon_digit = digit if digit in PENTAGON_DIGITS else 3 if inward == 5 else 5
        home_digit = PENTAGON_DIGITS[
            (PENTAGON_DIGITS.index(pentagon_digit) + steps) % 5
        ]
        rotations[digit] = (
            HEXAGON_DIGITS.index(home_digit) - HEXAGON_DIGITS.index(digit)
        ) % 6
    return base_cell, rotations


@cache
def _compute_base_cells() -> tuple[np.ndarray, list[int]]:
    """Compute the centre and home face of each base cell."""
    cells = []
    for face, (first_corner, *_) in enumerate(_FACE_CORNERS):
        pentagon_coords = _CORNER_COORDS[: POLAR_HOMES.get(first_corner, face) == face]
        points = (*_INNER_COORDS, *EDGE_CELLS_AT_HOME[face // 5], *pentagon_coords)
        cells += [
            (_lattice_to_unit_vector(face_frames()[face], point), face)
            for point in points
        ]
    cells.sort(key=lambda cell: -cell[0][2])
    return np.array([centre for centre, _ in cells]), [face for _, face in cells]


def _lattice_to_unit_vector(frame: np.ndarray, place: tuple[int, int]) -> np.ndarray:
    bearings = FACE_AZIMUTH - np.radians([0, 120])
    east, north = BASE_SPACING * np.array([np.sin(bearings), np.cos(bearings)]) @ place
    return _normalise([1, east, north] @ frame)


def _normalise(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)
