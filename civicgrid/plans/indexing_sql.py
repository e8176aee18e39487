"""DuckDB SQL equivalents of the indexing jobs."""

from civicgrid.plans.shared_sql import (
    IN_REGION,
    LOCATED,
    REQUESTS,
    STORED_REQUESTS,
    with_utc_timestamps,
    nullify_non_finite,
    h3_cells,
    inside,
    with_hexagon,
    with_nearest,
)

REQUESTS_WITH_HEXAGON = with_hexagon(REQUESTS)

REQUEST_CELLS = f"""
    SELECT notification_number,
           if(coalesce(latitude, longitude) IS NULL, '0', coalesce(hex_index, cell))
               AS h3_level8_index,
           CASE WHEN latitude IS NULL AND longitude IS NULL THEN 'no_location'
                WHEN latitude IS NULL OR longitude IS NULL THEN 'one_coordinate'
                WHEN hex_index IS NOT NULL THEN 'polygon'
                WHEN {IN_REGION} THEN 'computed'
                ELSE 'outside_region' END AS match_kind
    FROM {REQUESTS_WITH_HEXAGON} LEFT JOIN {h3_cells(8)} USING (longitude, latitude)"""

INDEX_SERVICE_REQUESTS = f"""
    FROM {STORED_REQUESTS} JOIN ({REQUEST_CELLS}) USING (notification_number)"""

HEX_POINT_PAIRS = f"""
    SELECT hex_index AS h3_level8_index, notification_number
    FROM {REQUESTS} JOIN {inside(REQUESTS, "hex_polygons", "hex_index")} USING (longitude, latitude)
"""

JOIN_FAILURE_REPORT = f"""
    SELECT count(*) AS total,
           count(*) FILTER (latitude IS NULL AND longitude IS NULL) AS no_location,
           count(*) FILTER ((latitude IS NULL) != (longitude IS NULL)) AS one_coordinate,
           count(*) FILTER ({LOCATED}) AS eligible,
           count(*) FILTER ({LOCATED} AND hex_index IS NULL) AS failed,
           failed / nullif(eligible, 0) AS failure_rate,
           failed * 1000 > eligible AS breached
    FROM {REQUESTS_WITH_HEXAGON}"""

_UNMATCHED = f"""(
    SELECT notification_number, latitude, longitude
    FROM {REQUESTS_WITH_HEXAGON} WHERE {LOCATED} AND hex_index IS NULL)"""
_CENTRES = """(
    SELECT hex_index AS nearest_hex_index, centroid_lat AS latitude, centroid_lon AS longitude
    FROM hex_polygons WHERE isfinite(centroid_lat) AND isfinite(centroid_lon))"""
UNMATCHED_REQUESTS = (
    f"FROM {with_nearest(_UNMATCHED, _CENTRES, 'nearest_hex_index', 5000)}"
)

REQUEST_H3_CELLS = f"""
    SELECT notification_number,
           if(coalesce(latitude, longitude) IS NULL, '0', level8.cell) AS h3_level8_index,
           if(coalesce(latitude, longitude) IS NULL, '0', level9.cell) AS h3_level9_index,
           if(coalesce(latitude, longitude) IS NULL, '0', level10.cell) AS h3_level10_index
    FROM {REQUESTS}
    LEFT JOIN {h3_cells(8)} level8 USING (longitude, latitude)
    LEFT JOIN {h3_cells(9)} level9 USING (longitude, latitude)
    LEFT JOIN {h3_cells(10)} level10 USING (longitude, latitude)"""

VALIDATE_CELLS_AGAINST_H3 = f"""
    SELECT hex_index, count(*) AS requests, count(*) FILTER (cell != hex_index) AS differing,
           differing = 0 AS is_match
    FROM {REQUESTS_WITH_HEXAGON} JOIN {h3_cells(8)} USING (longitude, latitude)
    WHERE hex_index IS NOT NULL GROUP BY hex_index"""

EXPORT_INDEXED_CSV = f"""
    SELECT coalesce(year(creation_timestamp) || '-Q' || quarter(creation_timestamp), 'unknown')
               AS creation_quarter,
           count(*) AS row_count,
           count(*) FILTER (h3_level8_index = '0') AS no_location,
           count(DISTINCT h3_level8_index) FILTER (h3_level8_index != '0') AS distinct_cells,
           min(notification_number) AS first_number,
           max(notification_number) AS last_number
    FROM ({INDEX_SERVICE_REQUESTS}) GROUP BY ALL"""

_CONTROL_COPY = nullify_non_finite(with_utc_timestamps("request_copy"))
RECONCILE_REQUEST_CELLS = f"""
    WITH copies AS MATERIALIZED (
        SELECT c.*, if(coalesce(c.latitude, c.longitude) IS NULL, '0', cell) AS copy_cell
        FROM {_CONTROL_COPY} c LEFT JOIN {h3_cells(8, _CONTROL_COPY)} USING (longitude, latitude)),
    assigned AS MATERIALIZED ({REQUEST_CELLS}),
    failed AS (
        SELECT * EXCLUDE (match_kind) FROM {REQUESTS} JOIN assigned USING (notification_number)
        EXCEPT FROM copies)
    SELECT notification_number, r.latitude, r.longitude, h3_level8_index, match_kind,
           count(c.notification_number) AS copy_rows,
           CASE WHEN copy_rows = 0 THEN 'missing'
                WHEN bool_or(copy_cell IS NOT DISTINCT FROM h3_level8_index) THEN 'other_columns'
                ELSE 'cell' END AS problem,
           if(problem = 'other_columns', h3_level8_index, min(copy_cell)) AS copy_index
    FROM {STORED_REQUESTS} r JOIN assigned USING (notification_number)
    SEMI JOIN failed USING (notification_number) LEFT JOIN copies c USING (notification_number)
    GROUP BY 1, 2, 3, 4, 5"""
