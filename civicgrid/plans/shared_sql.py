"""Building blocks of the DuckDB restatements. Each is a query that can stand in a FROM clause.

They favour the obvious method over the fast one, and share no code with the operators.
"""

IN_REGION = "longitude BETWEEN 16 AND 23 AND latitude BETWEEN -29 AND -24"
LOCATED = "longitude IS NOT NULL AND latitude IS NOT NULL"
DURATION_HOURS = (
    "round_even(epoch(completion_timestamp - creation_timestamp) / 3600, 0)::BIGINT"
)


def with_utc_timestamps(table: str) -> str:
    """A table of requests with its times as plain UTC."""
    return f"""(SELECT * REPLACE (
        make_timestamp(epoch_us(creation_timestamp)) AS creation_timestamp,
        make_timestamp(epoch_us(completion_timestamp)) AS completion_timestamp) FROM {table})"""


def nullify_non_finite(requests: str) -> str:
    """Requests with NaN and infinities as null."""
    return f"""(SELECT * REPLACE (
        if(isfinite(reference_number), reference_number, NULL) AS reference_number,
        if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude) FROM {requests})"""


STORED_REQUESTS = with_utc_timestamps("service_requests")
REQUESTS = nullify_non_finite(STORED_REQUESTS)


def floor_to_six_hours(time: str) -> str:
    """The start of the six-hour period."""
    return f"time_bucket(INTERVAL 6 HOUR, {time})"


def vertices(layer: str, key: str) -> str:
    """Each vertex ``x``, ``y`` of a layer with its position and its successor ``nx``, ``ny``."""
    return f"""(
        WITH parts AS (
            SELECT {key}, generate_subscripts(shape, 1) AS polygon_no, unnest(shape) AS part
            FROM {layer}),
        rings AS (
            SELECT {key}, polygon_no, generate_subscripts(part, 1) AS ring_no,
                   list_filter(unnest(part), lambda v: isfinite(v.x) AND isfinite(v.y)) AS ring
            FROM parts),
        corners AS (
            SELECT {key}, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
                   generate_subscripts(ring, 1)::INT AS vertex_no, unnest(ring) AS v
            FROM rings)
        SELECT * EXCLUDE (v), v.x, v.y,
               coalesce(lead(v.x) OVER around, first(v.x) OVER around) AS nx,
               coalesce(lead(v.y) OVER around, first(v.y) OVER around) AS ny
        FROM corners
        WINDOW around AS (PARTITION BY {key}, polygon_no, ring_no ORDER BY vertex_no))"""


def inside(
    points: str, layer: str, key: str, x: str = "longitude", y: str = "latitude"
) -> str:
    """Each distinct position of ``points`` with the ``key`` of each shape strictly around it."""
    return f"""(
        WITH border AS {vertices(layer, key)},
        boxes AS (
            SELECT {key}, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1
            FROM border GROUP BY ALL),
        near AS MATERIALIZED (
            SELECT DISTINCT {x} AS px, {y} AS py, {key}
            FROM (SELECT {x}, {y} FROM {points})
            JOIN boxes ON {x} BETWEEN x0 AND x1 AND {y} BETWEEN y0 AND y1)
        SELECT px AS {x}, py AS {y}, {key}
        FROM near JOIN border USING ({key})
        GROUP BY px, py, {key}
        HAVING count(*) FILTER ((y > py) != (ny > py)
                                AND px - x < (nx - x) * (py - y) / (ny - y)) % 2 = 1
           AND NOT bool_or((nx - x) * (py - y) = (ny - y) * (px - x)
                           AND px BETWEEN least(x, nx) AND greatest(x, nx)
                           AND py BETWEEN least(y, ny) AND greatest(y, ny)))"""


def with_hexagon(points: str) -> str:
    """``points`` with the lowest ``hex_index`` around each, or null."""
    return f"""(
        SELECT p.*, hex_index FROM {points} p
        LEFT JOIN (SELECT longitude, latitude, min(hex_index) AS hex_index
                   FROM {inside(points, "hex_polygons", "hex_index")} GROUP BY ALL)
        USING (longitude, latitude))"""


def h3_cells(resolution: int, requests: str = REQUESTS) -> str:
    """The H3 ``cell`` of each request position in the service region, one digit at a time."""
    return f"""(
        WITH RECURSIVE angles AS (
            SELECT DISTINCT longitude, latitude, radians(latitude) AS lat,
                   -0.230961644455383637::DOUBLE AS lat0,
                   radians(longitude) - 0.506495587332349035::DOUBLE AS dlon
            FROM {requests} WHERE {IN_REGION}),
        polar AS (
            SELECT longitude, latitude,
                   tan(acos(sin(lat0) * sin(lat) + cos(lat0) * cos(lat) * cos(dlon)))
                       / 0.381966011250105 * pow(sqrt(7), {resolution}) AS r,
                   3.003214169499538391::DOUBLE - {resolution % 2} * asin(sqrt(3 / 28))
                       - atan2(cos(lat) * sin(dlon),
                               cos(lat0) * sin(lat) - sin(lat0) * cos(lat) * cos(dlon)) AS theta,
                   r * sin(theta) / sin(pi() / 3) AS v,
                   r * cos(theta) + v / 2 AS u
            FROM angles),
        centres AS (
            SELECT longitude, latitude, floor(u)::BIGINT + i AS a, floor(v)::BIGINT + j AS b
            FROM polar, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) corners(i, j)
            QUALIFY row_number() OVER (PARTITION BY longitude, latitude
                ORDER BY (u - a) ** 2 - (u - a) * (v - b) + (v - b) ** 2) = 1),
        walk AS (
            SELECT *, {resolution} AS depth, (1::BIGINT << {3 * (15 - resolution)}) - 1 AS digits
            FROM centres
            UNION ALL
            SELECT longitude, latitude, pa, pb, depth - 1, digits + ((list_position(
                       [[0, 0], [-1, -1], [0, 1], [-1, 0], [1, 0], [0, -1], [1, 1]],
                       [a - if(odd, 2 * pa + pb, 3 * pa - pb),
                        b - if(odd, 3 * pb - pa, pa + 2 * pb)]) - 1)::BIGINT << 3 * (15 - depth))
            FROM (SELECT *, depth % 2 = 1 AS odd,
                         round(if(odd, 3 * a - b, 2 * a + b) / 7)::BIGINT AS pa,
                         round(if(odd, a + 2 * b, 3 * b - a) / 7)::BIGINT AS pb
                  FROM walk WHERE depth > 0))
        SELECT longitude, latitude,
               lower(hex({1 << 59 | resolution << 52 | 86 << 45} + digits)) AS cell
        FROM walk WHERE depth = 0)"""


def great_circle_distance(a: str, b: str) -> str:
    """The great-circle metres between the rows with aliases ``a`` and ``b``."""
    return f"""(2 * 6371008.8 * asin(least(1, sqrt(
        sin(radians({a}.latitude - {b}.latitude) / 2) ** 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
          * sin(radians({a}.longitude - {b}.longitude) / 2) ** 2))))"""


def with_nearest(points: str, targets: str, key: str, metres: int) -> str:
    """``points`` with the ``key`` and ``distance_m`` of the nearest target in range, or nulls."""
    return f"""(
        WITH everything AS MATERIALIZED (FROM {points}),
        sites AS (
            SELECT DISTINCT longitude, latitude FROM everything
            WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
        measured AS (
            SELECT s.*, t.{key}, {great_circle_distance("s", "t")} AS distance_m
            FROM sites s JOIN {targets} t
              ON t.latitude BETWEEN s.latitude - {metres} / 1e5 AND s.latitude + {metres} / 1e5),
        best AS (
            FROM measured WHERE distance_m <= {metres}
            QUALIFY row_number() OVER (
                PARTITION BY longitude, latitude ORDER BY distance_m, {key}) = 1)
        SELECT everything.*, {key}, distance_m
        FROM everything LEFT JOIN best USING (longitude, latitude))"""


def _series(coefficients: tuple[float, ...], term: str) -> str:
    return " + ".join(
        f"{c:.15e} * {term.format(2 * j)}" for j, c in enumerate(coefficients, 1)
    )


# The published Krüger coefficients of WGS 84, its eccentricity and its scaled rectifying radius.
_ALPHA = (
    8.377318206244698e-4,
    7.608527773572307e-7,
    1.197645503329453e-9,
    2.429170607e-12,
)
_BETA = (
    8.377321640579486e-4,
    5.905870152220203e-8,
    1.673482665283997e-10,
    2.164798040e-13,
)
_E = "8.181919084262149e-2"
_RADIUS = "(0.9996 * 6.367449145823415e6)"

PROJECTED_REQUESTS = f"""(
    SELECT *,
           sinh(asinh(tan(radians(latitude))) - {_E} * atanh({_E} * sin(radians(latitude)))) AS t,
           atan(t / cos(radians(longitude - 21))) AS xi,
           asinh(sin(radians(longitude - 21)) / sqrt(t * t + cos(radians(longitude - 21)) ** 2))
               AS eta,
           5e5 + {_RADIUS} * (eta + {_series(_ALPHA, "cos({0} * xi) * sinh({0} * eta)")})
               AS easting,
           1e7 + {_RADIUS} * (xi + {_series(_ALPHA, "sin({0} * xi) * cosh({0} * eta)")})
               AS northing,
           round_even(easting / 500, 0)::BIGINT * 500 AS grid_easting,
           round_even(northing / 500, 0)::BIGINT * 500 AS grid_northing
    FROM {REQUESTS} WHERE {IN_REGION})"""

GRID_NODES_IN_DEGREES = f"""(
    SELECT grid_easting, grid_northing, 21 + degrees(atan(sinh(eta) / cos(xi))) AS longitude,
           degrees(atan(sinh(list_reduce(
               [psi, 0, 0, 0, 0, 0, 0, 0], lambda q, _: psi + {_E} * atanh({_E} * tanh(q))))))
               AS latitude
    FROM (SELECT DISTINCT grid_easting, grid_northing,
                 (grid_northing - 1e7) / {_RADIUS} AS u, (grid_easting - 5e5) / {_RADIUS} AS v,
                 u - ({_series(_BETA, "sin({0} * u) * cosh({0} * v)")}) AS xi,
                 v - ({_series(_BETA, "cos({0} * u) * sinh({0} * v)")}) AS eta,
                 atanh(sin(xi) / cosh(eta)) AS psi
          FROM (SELECT grid_easting, grid_northing FROM {PROJECTED_REQUESTS})))"""
