"""DuckDB SQL equivalents of the release jobs and their audits."""

from civicgrid.plans.catchment_sql import CATCHMENT_SUBSAMPLE
from civicgrid.plans.roads_sql import ROAD_SUBSAMPLE
from civicgrid.plans.shared_sql import (
    GRID_NODES_IN_DEGREES,
    PROJECTED_REQUESTS,
    REQUESTS,
    DURATION_HOURS,
    floor_to_six_hours,
    with_nearest,
)
from civicgrid.plans.wind_sql import CLEAN_STATION_WIND, STATIONS, WIND_SIX_HOUR_MEANS

PSEUDONYMISE_COMPATIBLE = """
    SELECT notification_number, hash_id,
           if(hash_id IS NULL, NULL, count(*) OVER (PARTITION BY hash_id)) AS shared_by
    FROM (SELECT notification_number,
                 try_cast(regexp_extract(notification_number, '^[0-9]{1,12}$') AS DOUBLE) AS v,
                 '_*' || printf('%.0f', v * v) || '*_' AS s,
                 unhex('000000100000000100040009' || printf('%08x', len(s))) AS header,
                 sha256(header || encode(s))[:8] AS hash_id
          FROM service_requests)"""

GENERALISE_LOCATIONS = f"""
    SELECT notification_number, grid_easting, grid_northing, node.longitude, node.latitude
    FROM service_requests
    LEFT JOIN {PROJECTED_REQUESTS} USING (notification_number)
    LEFT JOIN {GRID_NODES_IN_DEGREES} node USING (grid_easting, grid_northing)"""

_ANONYMISED_REQUESTS = f"""(
    SELECT notification_number, hash_id, {floor_to_six_hours("creation_timestamp")} AS creation_timestamp_6h,
           {DURATION_HOURS} AS duration_to_completion_hours, official_suburb, directorate, department,
           branch, section, code_group, code, cause_code, g.longitude, g.latitude
    FROM {REQUESTS}
    JOIN ({PSEUDONYMISE_COMPATIBLE}) USING (notification_number)
    JOIN ({GENERALISE_LOCATIONS}) g USING (notification_number))"""


def _catchment_release(subsample_sql: str) -> str:
    return f"""
        SELECT c.* EXCLUDE (notification_number, longitude, latitude),
               wind_speed_m_sec, wind_dir_deg, longitude, latitude
        FROM {_ANONYMISED_REQUESTS} c
        LEFT JOIN (SELECT {floor_to_six_hours("date_time")} AS creation_timestamp_6h,
                          avg(wind_speed_m_sec) AS wind_speed_m_sec,
                          avg(wind_dir_deg) AS wind_dir_deg
                   FROM ({CLEAN_STATION_WIND}) GROUP BY 1) USING (creation_timestamp_6h)
        WHERE notification_number IN (SELECT notification_number FROM ({subsample_sql}))"""


RELEASE_CATCHMENT_REQUESTS = _catchment_release(CATCHMENT_SUBSAMPLE)

RELEASE_ROAD_CATCHMENT = _catchment_release(ROAD_SUBSAMPLE)

RELEASE_ALL_REQUESTS = f"""
    SELECT c.* EXCLUDE (notification_number, longitude, latitude, station, distance_m),
           wind_speed_m_sec, wind_dir_deg, longitude, latitude
    FROM {with_nearest(_ANONYMISED_REQUESTS, STATIONS, "station", 10_000)} c
    LEFT JOIN ({WIND_SIX_HOUR_MEANS}) w
      ON w.station = c.station AND period_start = creation_timestamp_6h"""

LUMP_RARE_CATEGORIES = "SELECT notification_number, {} FROM service_requests".format(
    ", ".join(
        f"if(count(*) OVER (PARTITION BY {name}) < 40, 'Other', {name}) AS {name}"
        for name in "directorate department branch section code_group code cause_code".split()
    )
)

ADAPTIVE_LOCATION_GRID = f"""
    WITH RECURSIVE dated AS (
        SELECT notification_number, creation_timestamp::DATE AS creation_date, easting, northing
        FROM {PROJECTED_REQUESTS} WHERE creation_timestamp IS NOT NULL),
    tries AS (
        SELECT *, 250 AS grid_m, 0::BIGINT AS e, 0::BIGINT AS n, false AS placed FROM dated
        UNION ALL
        SELECT *, count(*) OVER (PARTITION BY creation_date, e, n) >= 5
        FROM (SELECT notification_number, creation_date, easting, northing, grid_m * 2 AS size,
                     round_even(easting / size, 0)::BIGINT * size AS e,
                     round_even(northing / size, 0)::BIGINT * size AS n
              FROM tries WHERE NOT placed AND grid_m < 8000))
    SELECT notification_number, dated.creation_date, grid_m, e AS grid_easting, n AS grid_northing
    FROM dated LEFT JOIN (FROM tries WHERE placed) USING (notification_number)"""

RELEASE_PRECISION_AUDIT = f"""
    SELECT official_suburb, count(*) AS requests, avg(shift) AS mean_shift_m,
           max(shift) AS max_shift_m,
           max(date_diff('second', {floor_to_six_hours("creation_timestamp")}, creation_timestamp))
               AS max_time_shift_seconds,
           count(DISTINCT (grid_easting, grid_northing)) AS grid_nodes
    FROM (SELECT *, sqrt((easting - grid_easting) ** 2 + (northing - grid_northing) ** 2) AS shift
          FROM {PROJECTED_REQUESTS})
    GROUP BY ALL"""

RELEASE_GROUP_SIZES = f"""
    SELECT *, sum(requests) OVER (ORDER BY group_size) / sum(requests) OVER () AS cumulative_share
    FROM (SELECT group_size, count(*) AS group_count, sum(group_size)::BIGINT AS requests
          FROM (SELECT count(*) AS group_size FROM {PROJECTED_REQUESTS}
                GROUP BY grid_easting, grid_northing, directorate,
                         {floor_to_six_hours("creation_timestamp")})
          GROUP BY ALL)"""
