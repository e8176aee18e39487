"""DuckDB SQL equivalents of the spatial layer jobs."""

from civicgrid.plans.shared_sql import (
    LOCATED,
    PROJECTED_REQUESTS,
    REQUESTS,
    inside,
    vertices,
)

LAYER_PROFILES = (
    " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, count(DISTINCT {key}) AS features,
               count(*) FILTER (x IS NULL) AS empty_features, count(x) AS vertex_count,
               if(max(parts) > 1, 'MULTIPOLYGON', 'POLYGON') AS geometry_type, {srid} AS srid,
               min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
        FROM (SELECT {key}, len(shape) AS parts FROM {layer})
        LEFT JOIN {vertices(layer, key)} USING ({key})"""
        for layer, key, srid in (
            ("hex_polygons", "hex_index", 4326),
            ("suburbs", "suburb_id", 3857),
            ("travel_areas", "area_id", 4326),
        )
    )
    + (f""" UNION ALL
    SELECT 'service_requests', count(*), count(*) - count(x), count(x), 'POINT', 4326,
           min(x), min(y), max(x), max(y)
    FROM (SELECT if({LOCATED}, longitude, NULL) AS x, if({LOCATED}, latitude, NULL) AS y
          FROM {REQUESTS})""")
)

SUBURB_CENTROIDS = f"""
    WITH shifted AS (
        SELECT *, min(x) OVER whole AS x0, min(y) OVER whole AS y0
        FROM {vertices("suburbs", "suburb_id")} WINDOW whole AS (PARTITION BY suburb_id)),
    triangles AS (
        SELECT *, ((x - x0) * (ny - y0) - (nx - x0) * (y - y0)) / 2 AS a FROM shifted),
    signed AS (
        SELECT *, a * if(ring_no = 1, 1, -1)
                    * sign(sum(a) OVER (PARTITION BY suburb_id, polygon_no, ring_no)) AS w
        FROM triangles),
    totals AS (
        SELECT suburb_id, sum(w) AS area,
               if(area > 0, x0 + sum(w * (x - x0 + (nx - x0))) / 3 / area, NULL) AS centroid_x,
               if(area > 0, y0 + sum(w * (y - y0 + (ny - y0))) / 3 / area, NULL) AS centroid_y
        FROM signed GROUP BY suburb_id, x0, y0)
    SELECT suburb_id, suburb_name, coalesce(area, 0) AS area_m2, centroid_x, centroid_y,
           degrees(centroid_x / 6378137) AS longitude,
           degrees(2 * atan(exp(centroid_y / 6378137))) - 90 AS latitude
    FROM suburbs LEFT JOIN totals USING (suburb_id)"""

EXPORT_SUBURBS_LONLAT = f"""
    SELECT suburb_id, polygon_no, ring_no, vertex_no, degrees(x / 6378137) AS longitude,
           degrees(2 * atan(exp(y / 6378137))) - 90 AS latitude
    FROM {vertices("suburbs", "suburb_id")}"""

REQUESTS_TO_UTM = f"""
    SELECT notification_number, easting, northing,
           longitude AS longitude_back, latitude AS latitude_back
    FROM {PROJECTED_REQUESTS}"""

_MERCATOR_REQUESTS = f"""(
    SELECT *, radians(longitude) * 6378137 AS mx,
           if(abs(latitude) < 90, ln(tan(radians(45 + latitude / 2))) * 6378137, NULL) AS my
    FROM {REQUESTS} WHERE {LOCATED})"""

SUBURB_LABEL_AUDIT = f"""
    SELECT notification_number, official_suburb, suburb_id, suburb_name,
           CASE WHEN suburb_id IS NULL THEN 'no_polygon'
                WHEN coalesce(trim(official_suburb, ' '), '') = '' THEN 'unlabelled'
                WHEN upper(trim(official_suburb, ' ')) = upper(trim(suburb_name, ' ')) THEN 'agrees'
                ELSE 'differs' END AS verdict
    FROM {_MERCATOR_REQUESTS}
    LEFT JOIN (SELECT mx, my, min(suburb_id) AS suburb_id
               FROM {inside(_MERCATOR_REQUESTS, "suburbs", "suburb_id", "mx", "my")} GROUP BY ALL)
        USING (mx, my)
    LEFT JOIN suburbs USING (suburb_id)"""
