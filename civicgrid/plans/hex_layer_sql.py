"""DuckDB SQL equivalents of the hexagon file checks."""

from civicgrid.plans.shared_sql import vertices

HEX_FEATURES = """(
    WITH listed AS (
        SELECT file_name, if(json_valid(geojson), geojson, '{}') -> '$.features[*]' AS features
        FROM hex_documents),
    single AS (
        SELECT file_name, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS f
        FROM listed)
    SELECT file_name, feature_no,
           f ->> '$.properties.index' AS hex_index,
           try_cast(f ->> '$.properties.centroid_lat' AS DOUBLE) AS centroid_lat,
           try_cast(f ->> '$.properties.centroid_lon' AS DOUBLE) AS centroid_lon,
           try_cast((f -> '$.properties.resolution')::VARCHAR AS INT) AS resolution,
           f ->> '$.geometry.type' AS geometry_type,
           CASE geometry_type
               WHEN 'Polygon' THEN [try_cast(f -> '$.geometry.coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(f -> '$.geometry.coordinates' AS DOUBLE[][][][])
               ELSE [] END AS polygons,
           flatten(flatten(polygons)) AS positions
    FROM single)"""

RECONCILE_HEX_KEYS = f"""
    WITH extracted AS (FROM {HEX_FEATURES} WHERE resolution = 8)
    SELECT *, extracted_only + trusted_only = 0 AS is_match
    FROM (SELECT
        (SELECT count(*) FROM extracted) AS extracted_rows,
        (SELECT count(*) FROM hex_polygons) AS trusted_rows,
        (SELECT count(*) FROM extracted ANTI JOIN hex_polygons USING (hex_index)) AS extracted_only,
        (SELECT count(*) FROM hex_polygons ANTI JOIN extracted USING (hex_index)) AS trusted_only)
"""

RECONCILE_HEX_GEOMETRY = f"""
    WITH known AS (
        FROM {HEX_FEATURES} SEMI JOIN hex_polygons USING (hex_index) WHERE resolution = 8),
    compared AS (
        SELECT file_name, feature_no, p, x, y,
               abs(p[1] - x) <= 1e-6 AND abs(p[2] - y) <= 1e-6 AS agree
        FROM (SELECT *, unnest(positions) AS p FROM known)
        JOIN {vertices("hex_polygons", "hex_index")} USING (hex_index)),
    sound AS (
        SELECT file_name, feature_no FROM compared GROUP BY ALL
        HAVING count(DISTINCT p) = count(DISTINCT p) FILTER (agree)
           AND count(DISTINCT (x, y)) = count(DISTINCT (x, y)) FILTER (agree))
    SELECT file_name, hex_index,
           if(len(positions) > 0, 'different_outline', 'no_geometry') AS problem
    FROM known ANTI JOIN sound USING (file_name, feature_no)"""

HEX_HIERARCHY_CHECK = f"""
    WITH cells AS (
        SELECT DISTINCT hex_index, ('0x' || hex_index)::BIGINT AS id,
               ('0x' || hex_index[2])::INT AS depth
        FROM {HEX_FEATURES} WHERE regexp_full_match(hex_index, '8[89a][0-9a-f]{{13}}')),
    roles AS (
        SELECT hex_index, depth, true AS own FROM cells WHERE depth < 10
        UNION ALL
        SELECT lower(hex((id - (1::BIGINT << 52)) | (7::BIGINT << 3 * (15 - depth)))),
               depth - 1, false
        FROM cells WHERE depth > 8)
    SELECT hex_index, depth AS resolution, bool_or(own) AS listed,
           (count(*) FILTER (NOT own))::INT AS children
    FROM roles GROUP BY ALL"""
