"""DuckDB SQL equivalents of the catchment jobs."""

from civicgrid.plans.geography_sql import SUBURB_CENTROIDS
from civicgrid.plans.shared_sql import (
    LOCATED,
    REQUESTS,
    STORED_REQUESTS,
    great_circle_distance,
    inside,
)
from civicgrid.plans.wind_sql import CLEAN_STATION_WIND

_AREAS = """(
    FROM travel_areas WHERE isomax <= 1
    AND suburb_id IN (SELECT suburb_id FROM suburbs WHERE suburb_name = 'VELMORA SOUTH'))"""

CATCHMENT_SUBSAMPLE = f"""
    FROM {STORED_REQUESTS}
    SEMI JOIN {inside(REQUESTS, _AREAS, "area_id")} USING (longitude, latitude)"""

CATCHMENT_HOURLY_WIND = f"""
    SELECT *
    FROM (SELECT *, date_trunc('hour', creation_timestamp) AS creation_hour
          FROM ({CATCHMENT_SUBSAMPLE}))
    LEFT JOIN (SELECT DISTINCT ON (date_time) date_time AS creation_hour,
                      wind_dir_deg, wind_speed_m_sec
               FROM ({CLEAN_STATION_WIND}) ORDER BY date_time, sheet_name DESC, row_no DESC)
    USING (creation_hour)"""

EXPAND_TO_TOUCHED_SUBURBS = f"""
    WITH chosen AS ({CATCHMENT_SUBSAMPLE})
    SELECT notification_number, official_suburb, latitude, longitude,
           notification_number IN (SELECT notification_number FROM chosen) AS in_sample
    FROM {REQUESTS} r
    WHERE {LOCATED}
      AND EXISTS (FROM chosen c WHERE c.official_suburb IS NOT DISTINCT FROM r.official_suburb)"""

TRAVEL_AREA_REQUEST_COUNTS = f"""
    SELECT area_id, suburb_id, isomin, isomax, count(notification_number) AS requests,
           count(notification_number) - count(completion_timestamp) AS open_requests
    FROM travel_areas
    LEFT JOIN {inside(REQUESTS, "travel_areas", "area_id")} USING (area_id)
    LEFT JOIN {REQUESTS} USING (longitude, latitude)
    GROUP BY ALL"""

ARC_MINUTE_CATCHMENTS = f"""
    WITH centres AS MATERIALIZED (FROM ({SUBURB_CENTROIDS}) WHERE longitude IS NOT NULL),
    near AS (
        SELECT suburb_id, {great_circle_distance("c", "r")} AS metres FROM centres c, {REQUESTS} r
        WHERE abs(r.latitude) <= 90 AND abs(r.longitude) <= 180
          AND degrees(metres / 6371008.8) <= 1 / 60)
    SELECT suburb_id, count(metres) AS requests, avg(metres) AS mean_distance_m
    FROM centres LEFT JOIN near USING (suburb_id) GROUP BY ALL"""
