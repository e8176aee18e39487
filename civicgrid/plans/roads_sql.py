"""DuckDB reference queries for the road jobs."""

from civicgrid.plans.geography_sql import SUBURB_CENTROIDS
from civicgrid.plans.shared_sql import (
    LOCATED,
    REQUESTS,
    STORED_REQUESTS,
    inside,
    with_hexagon,
    with_nearest,
)

SUBURB_ORIGINS = f"""
    SELECT suburb_id, node_id
    FROM {with_nearest(f"({SUBURB_CENTROIDS})", "road_nodes", "node_id", 500)}
    WHERE node_id IS NOT NULL"""


def _reachable_nodes(max_seconds: int) -> str:
    return f"""
        WITH RECURSIVE arrivals AS (
            SELECT *, 0::BIGINT AS elapsed FROM ({SUBURB_ORIGINS})
            UNION
            SELECT suburb_id, to_node, elapsed + travel_seconds
            FROM arrivals JOIN road_edges ON from_node = node_id
            WHERE travel_seconds BETWEEN 0 AND {max_seconds} - elapsed)
        SELECT suburb_id, node_id, min(elapsed) AS travel_seconds FROM arrivals GROUP BY ALL"""


SNAP_REQUESTS_TO_ROADS = f"""
    SELECT notification_number, node_id, distance_m
    FROM {with_nearest(REQUESTS, "road_nodes", "node_id", 500)} WHERE {LOCATED}"""

ROAD_REACH = _reachable_nodes(60)

ROAD_CATCHMENT_REQUESTS = f"""
    SELECT suburb_id, notification_number, travel_seconds
    FROM ({SNAP_REQUESTS_TO_ROADS}) JOIN ({ROAD_REACH}) USING (node_id)"""

ROAD_SUBSAMPLE = f"""
    FROM {STORED_REQUESTS}
    SEMI JOIN (FROM ({ROAD_CATCHMENT_REQUESTS}) JOIN suburbs USING (suburb_id)
               WHERE suburb_name = 'VELMORA SOUTH') USING (notification_number)"""

ROAD_ISOCHRONE_CELLS = f"""
    SELECT *, if(travel_seconds <= 60, 0, if(travel_seconds <= 120, 1, 2))::DOUBLE AS isomin,
              if(travel_seconds <= 60, 1, if(travel_seconds <= 120, 2, 5))::DOUBLE AS isomax
    FROM (SELECT suburb_id, hex_index, min(travel_seconds) AS travel_seconds,
                 count(*) AS reached_nodes
          FROM ({_reachable_nodes(300)}) JOIN {with_hexagon("road_nodes")} USING (node_id)
          WHERE hex_index IS NOT NULL GROUP BY ALL)"""

CATCHMENT_METHOD_AGREEMENT = f"""
    WITH areas AS (FROM travel_areas WHERE isomax <= 1),
    by_area AS (
        SELECT DISTINCT suburb_id, notification_number, 1 AS area
        FROM {inside(REQUESTS, "areas", "area_id")}
        JOIN {REQUESTS} USING (longitude, latitude) JOIN areas USING (area_id)),
    either AS (
        FROM by_area FULL JOIN ({ROAD_CATCHMENT_REQUESTS}) USING (suburb_id, notification_number))
    SELECT suburb_id, suburb_name,
           suburb_id IN (SELECT suburb_id FROM areas WHERE suburb_id IS NOT NULL) AS has_area,
           suburb_id IN (SELECT suburb_id FROM ({SUBURB_ORIGINS})) AS has_origin,
           count(area + travel_seconds) AS in_both,
           count(area) - in_both AS area_only,
           count(travel_seconds) - in_both AS road_only,
           in_both / nullif(count(notification_number), 0) AS agreement
    FROM suburbs LEFT JOIN either USING (suburb_id) GROUP BY suburb_id, suburb_name"""
