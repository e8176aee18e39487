"""DuckDB SQL equivalents of the reporting jobs."""

from civicgrid.plans.catchment_sql import CATCHMENT_SUBSAMPLE
from civicgrid.plans.indexing_sql import INDEX_SERVICE_REQUESTS, REQUESTS_WITH_HEXAGON
from civicgrid.plans.shared_sql import (
    IN_REGION,
    REQUESTS,
    DURATION_HOURS,
    great_circle_distance,
    h3_cells,
    vertices,
)

CHART_LABEL = """replace(replace(directorate,
    'COMMUNITY SERVICES AND HEALTH', 'COMM SERV & HEALTH'),
    'MANAGEMENT', 'MAN')"""

HEX_DIRECTORATE_MAP = f"""
    WITH counts AS (
        SELECT h3_level8_index AS hex_index, directorate AS winner, count(*) AS sr_count
        FROM ({INDEX_SERVICE_REQUESTS}) GROUP BY ALL),
    winners AS (
        SELECT *, (sum(sr_count) OVER (PARTITION BY hex_index))::BIGINT AS total FROM counts
        QUALIFY row_number() OVER (
            PARTITION BY hex_index ORDER BY sr_count DESC, winner NULLS LAST) = 1)
    SELECT hex_index,
           if(prevalence < 40, 'Other', replace(replace(winner, 'AND', '&'), 'MANAGEMENT', 'MAN'))
               AS directorate,
           sr_count, total AS total_sr_poly, prevalence,
           CASE WHEN total < 20 THEN 1 WHEN total < 100 THEN 2 WHEN total < 500 THEN 3
                WHEN total < 2000 THEN 4 WHEN total <= 4000 THEN 5 END AS count_class
    FROM hex_polygons
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY winner) AS prevalence FROM winners)
    USING (hex_index)"""


def _boxplot(requests: str) -> str:
    return f"""
        WITH timed AS (
            SELECT {CHART_LABEL} AS directorate, if({DURATION_HOURS} > 0, {DURATION_HOURS}, NULL) AS hours
            FROM {requests}),
        boxed AS (
            SELECT *, quantile_cont(ln(hours), [0.25, 0.5, 0.75]) OVER (PARTITION BY directorate) q
            FROM timed)
        SELECT directorate, count(hours) AS plotted, count(*) - count(hours) AS dropped,
               exp(q[1]) AS q1_hours, exp(q[2]) AS median_hours, exp(q[3]) AS q3_hours,
               min(hours) FILTER (fenced) AS lower_whisker_hours,
               max(hours) FILTER (fenced) AS upper_whisker_hours,
               count(*) FILTER (NOT fenced) AS outliers
        FROM (SELECT *, ln(hours) BETWEEN 2.5 * q[1] - 1.5 * q[3] - 1e-9
                                      AND 2.5 * q[3] - 1.5 * q[1] + 1e-9 AS fenced FROM boxed)
        GROUP BY directorate, q"""


COMPLETION_TIME_BOXPLOT = _boxplot(REQUESTS)

CATCHMENT_COMPLETION_BOXPLOT = _boxplot(f"({CATCHMENT_SUBSAMPLE})")

CATEGORY_ROLLUP = f"""
    SELECT (3 - grouping(directorate) - grouping(department) - grouping(branch))::INT AS depth,
           directorate, department, branch, count(*) AS requests, count(hours) AS completed,
           avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
           quantile_cont(hours, 0.9) AS p90_hours
    FROM (SELECT *, {DURATION_HOURS} AS hours FROM {REQUESTS})
    GROUP BY ROLLUP (directorate, department, branch)"""

OPEN_BACKLOG_DAILY = f"""
    WITH spans AS (
        SELECT directorate, creation_timestamp::DATE AS first_day,
               if(completion_timestamp IS NULL, NULL,
                  greatest(creation_timestamp, completion_timestamp)::DATE) AS last_day
        FROM {REQUESTS} WHERE creation_timestamp IS NOT NULL),
    calendar AS (
        SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 DAY))::DATE
                   AS calendar_date
        FROM spans)
    SELECT directorate, calendar_date,
           count(*) FILTER (first_day = calendar_date) AS opened,
           count(*) FILTER (last_day = calendar_date) AS closed,
           count(*) FILTER (first_day <= calendar_date
                            AND (last_day IS NULL OR last_day > calendar_date)) AS backlog
    FROM spans, calendar GROUP BY ALL"""

HEX_HIERARCHY_ROLLUP = f"""
    SELECT lower(hex((('0x' || cell)::BIGINT - ((10 - resolution)::BIGINT << 52))
                     | ((1::BIGINT << 3 * (15 - resolution)) - 1))) AS hex_index,
           resolution, count(*) AS requests,
           count(*) - count(completion_timestamp) AS open_requests
    FROM {REQUESTS} JOIN {h3_cells(10)} USING (longitude, latitude),
         (VALUES (8), (9), (10)) levels(resolution)
    GROUP BY ALL"""

_HEX_REQUEST_COUNTS = f"""(
    SELECT hex_index, count(notification_number) AS requests
    FROM hex_polygons LEFT JOIN {REQUESTS_WITH_HEXAGON} USING (hex_index) GROUP BY ALL)"""

_ADJACENT_HEXAGONS = f"""(
    WITH points AS {vertices("hex_polygons", "hex_index")}
    SELECT a.hex_index, b.hex_index AS other FROM points a JOIN points b USING (x, y)
    UNION SELECT hex_index, hex_index FROM hex_polygons)"""

HEX_HOTSPOT_SCORES = f"""
    WITH counts AS {_HEX_REQUEST_COUNTS},
    around AS (
        SELECT a.hex_index, count(*) AS w, sum(requests)::BIGINT AS local_requests
        FROM {_ADJACENT_HEXAGONS} a JOIN counts ON counts.hex_index = other GROUP BY ALL)
    SELECT hex_index, requests, (w - 1)::INT AS neighbours, local_requests,
           (local_requests - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0)
               AS score
    FROM counts JOIN around USING (hex_index),
         (SELECT count(*) AS n, avg(requests) AS m, stddev_pop(requests) AS s FROM counts)"""

HOTSPOT_REGIONS = f"""
    WITH RECURSIVE busy AS MATERIALIZED (
        FROM {_HEX_REQUEST_COUNTS} QUALIFY requests > 0 AND requests >= 2 * avg(requests) OVER ()),
    links AS MATERIALIZED (FROM {_ADJACENT_HEXAGONS} WHERE other IN (SELECT hex_index FROM busy)),
    linked AS (
        SELECT hex_index AS origin, hex_index FROM busy
        UNION SELECT origin, other FROM linked JOIN links USING (hex_index))
    SELECT own.hex_index, own.requests, min(peer.hex_index) AS region_id,
           count(*) AS region_hexagons, sum(peer.requests)::BIGINT AS region_requests
    FROM linked JOIN busy peer USING (hex_index) JOIN busy own ON own.hex_index = origin
    GROUP BY ALL"""

REPEAT_REPORTS = f"""
    WITH reports AS (SELECT *, creation_timestamp AS t FROM {REQUESTS} WHERE {IN_REGION})
    SELECT a.notification_number, b.notification_number AS earlier_number,
           date_diff('second', b.t, a.t) AS gap_seconds, {great_circle_distance("a", "b")} AS distance_m
    FROM reports a JOIN reports b ON a.code = b.code AND b.t BETWEEN a.t - INTERVAL 24 HOUR AND a.t
    WHERE (b.t < a.t OR b.notification_number < a.notification_number) AND distance_m <= 50
    QUALIFY row_number() OVER (
        PARTITION BY a.notification_number ORDER BY b.t DESC, b.notification_number DESC) = 1"""
