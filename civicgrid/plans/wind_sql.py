"""DuckDB reference queries for the wind jobs."""

from civicgrid.plans.geography_sql import SUBURB_CENTROIDS
from civicgrid.plans.shared_sql import REQUESTS, floor_to_six_hours, with_nearest

# Sheet rows that start with a valid timestamp, with the sheet header and cells cast to numbers.
_TIMESTAMPED_ROWS = r"""(
    SELECT sheet_name, row_no, header,
           if(regexp_full_match(trim(cells[1], ' '), '\d\d?/\d\d?/\d{4} +\d\d?:\d\d?'),
              coalesce(try_strptime(cells[1], '%d/%m/%Y 24:00') + INTERVAL 1 DAY,
                       try_strptime(cells[1], '%d/%m/%Y %H:%M')), NULL) AS date_time,
           [if(regexp_full_match(c, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
               try_cast(c AS DOUBLE), NULL) FOR c IN cells] AS numbers
    FROM wind_sheets
    JOIN (SELECT sheet_name, cells AS header FROM wind_sheets WHERE row_no = 3) USING (sheet_name)
    WHERE row_no > 3 AND date_time IS NOT NULL)"""

CLEAN_STATION_WIND = f"""
    SELECT sheet_name, row_no, date_time,
           numbers[own[1]] AS wind_dir_deg, numbers[own[2]] AS wind_speed_m_sec
    FROM (SELECT *, [i FOR i IN range(2, len(header) + 1) IF header[i] ILIKE '%velmora%'] AS own
          FROM {_TIMESTAMPED_ROWS})
    WHERE len(own) = 2"""

LOAD_WIND_READINGS = f"""
    SELECT station, date_time, numbers[i] AS wind_dir_deg, numbers[i + 1] AS wind_speed_m_sec
    FROM (SELECT *, upper(trim(header[i], ' ')) AS station
          FROM (SELECT *, unnest(range(2, len(header) + 1, 2)) AS i FROM {_TIMESTAMPED_ROWS}))
    WHERE station != ''
    QUALIFY row_number() OVER (
        PARTITION BY station, date_time ORDER BY sheet_name DESC, row_no DESC, i DESC) = 1"""

_COMPLETE = (
    f"(FROM ({LOAD_WIND_READINGS}) WHERE wind_dir_deg + wind_speed_m_sec IS NOT NULL)"
)

NORMALISE_SHEET_HEADERS = """
    WITH named AS (
        SELECT *,
               translate(lower(strip_accents(coalesce(raw_name, ''))), $$'’$$, '') AS plain,
               trim(regexp_replace(plain, '[^a-z0-9]+', '_', 'g'), '_') AS words,
               if(words = '' OR words[1] BETWEEN '0' AND '9', 'x', '') || words AS name
        FROM (SELECT sheet_name, generate_subscripts(cells, 1)::INT AS column_no,
                     unnest(cells) AS raw_name
              FROM wind_sheets WHERE row_no = 3))
    SELECT sheet_name, column_no, raw_name, name || coalesce(
               '_' || nullif(count(*) OVER (PARTITION BY sheet_name, name ORDER BY column_no), 1),
               '') AS clean_name
    FROM named"""

WIND_SIX_HOUR_MEANS = f"""
    SELECT * EXCLUDE (east, north),
           if(sqrt(east ** 2 + north ** 2) >= 1e-9,
              round((degrees(atan2(east, north)) + 360) % 360, 6) % 360, NULL) AS circular_dir_deg
    FROM (SELECT station, {floor_to_six_hours("date_time")} AS period_start, count(*) AS readings,
                 avg(wind_speed_m_sec) AS wind_speed_m_sec, avg(wind_dir_deg) AS wind_dir_deg,
                 sum(sin(radians(wind_dir_deg))) AS east, sum(cos(radians(wind_dir_deg))) AS north
          FROM ({LOAD_WIND_READINGS}) GROUP BY 1, 2)"""

WIND_OUTAGES = f"""
    WITH hourly AS (SELECT *, 1 AS present FROM ({LOAD_WIND_READINGS}) WHERE minute(date_time) = 0),
    span AS (
        SELECT station,
               unnest(generate_series(min(date_time), max(date_time), INTERVAL 1 HOUR)) AS date_time
        FROM hourly GROUP BY station),
    lost AS (
        SELECT *, date_time - INTERVAL 1 HOUR
                      * row_number() OVER (PARTITION BY station ORDER BY date_time) AS run
        FROM span LEFT JOIN hourly USING (station, date_time)
        WHERE wind_dir_deg IS NULL OR wind_speed_m_sec IS NULL)
    SELECT station, min(date_time) AS first_hour, max(date_time) AS last_hour, count(*) AS hours,
           count(*) - count(present) AS absent_hours
    FROM lost GROUP BY station, run"""

WIND_FINGERPRINT_RISK = f"""
    SELECT station, count(*) AS readings, count(*) FILTER (overall = 1) AS unique_overall,
           count(*) FILTER (in_period = 1) AS unique_in_period
    FROM (SELECT station,
                 count(*) OVER (PARTITION BY station, wind_dir_deg, wind_speed_m_sec) AS overall,
                 count(*) OVER (PARTITION BY station, wind_dir_deg, wind_speed_m_sec,
                                             {floor_to_six_hours("date_time")}) AS in_period
          FROM {_COMPLETE})
    GROUP BY station"""

STATIONS = f"""(
    SELECT suburb_name AS station, longitude, latitude FROM ({SUBURB_CENTROIDS})
    WHERE longitude IS NOT NULL AND suburb_name IN (SELECT station FROM ({LOAD_WIND_READINGS}))
    QUALIFY row_number() OVER (PARTITION BY suburb_name ORDER BY suburb_id) = 1)"""

_REQUESTS_WITH_STATION = with_nearest(REQUESTS, STATIONS, "station", 10_000)

NEAREST_STATION_WIND = f"""
    SELECT notification_number, r.station, distance_m, wind_dir_deg, wind_speed_m_sec
    FROM {_REQUESTS_WITH_STATION} r LEFT JOIN ({LOAD_WIND_READINGS}) w
      ON w.station = r.station AND date_time = date_trunc('hour', creation_timestamp)"""

LATEST_WIND_BEFORE_REQUEST = f"""
    WITH r AS {_REQUESTS_WITH_STATION},
    recent AS (
        SELECT notification_number, date_time AS reading_time, wind_dir_deg, wind_speed_m_sec
        FROM r ASOF JOIN {_COMPLETE} w ON w.station = r.station AND creation_timestamp >= date_time
        WHERE creation_timestamp <= date_time + INTERVAL 6 HOUR)
    SELECT notification_number, station, reading_time, wind_dir_deg, wind_speed_m_sec
    FROM r LEFT JOIN recent USING (notification_number)"""

_SPEED_BAND = (
    "list_max([b FOR b IN [0, 2, 4, 6, 8, 10] IF b <= wind_speed_m_sec]) AS speed_from"
)

REQUEST_RATE_BY_WIND = f"""
    SELECT code, speed_from, requests, station_hours,
           1000 * requests / station_hours AS per_1000_hours
    FROM (SELECT code, {_SPEED_BAND}, count(*) AS requests
          FROM ({NEAREST_STATION_WIND}) JOIN service_requests USING (notification_number)
          GROUP BY 1, 2)
    JOIN (SELECT {_SPEED_BAND}, count(*) AS station_hours
          FROM ({LOAD_WIND_READINGS}) WHERE minute(date_time) = 0 GROUP BY 1) USING (speed_from)"""
