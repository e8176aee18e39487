"""DuckDB reference queries for the request validation jobs."""

from civicgrid.plans.shared_sql import (
    IN_REGION,
    LOCATED,
    REQUESTS,
    STORED_REQUESTS,
    with_utc_timestamps,
    nullify_non_finite,
)
from civicgrid.sources.tables import REQUEST_COLUMNS, REQUEST_TYPES

_CONTROL_COPY = nullify_non_finite(
    with_utc_timestamps(f"(SELECT {', '.join(REQUEST_COLUMNS)} FROM request_copy)")
)

RECONCILE_REQUEST_ROWS = f"""
    FROM {STORED_REQUESTS}
    SEMI JOIN (FROM {REQUESTS} EXCEPT FROM {_CONTROL_COPY}) USING (notification_number)"""

RECONCILE_REQUESTS_STRICT = f"""
    SELECT * EXCLUDE (side),
           count(*) FILTER (side = 1) AS source_count, count(*) FILTER (side = 2) AS copy_count
    FROM (SELECT *, 1 AS side FROM {REQUESTS} UNION ALL SELECT *, 2 FROM {_CONTROL_COPY})
    GROUP BY ALL HAVING source_count != copy_count"""

REQUEST_COLUMN_DRIFT = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS pairs,
               count(c.{name}) FILTER (s.{name} IS NULL) AS null_in_source,
               count(s.{name}) FILTER (c.{name} IS NULL) AS null_in_copy,
               count(*) FILTER (s.{name} != c.{name}) AS changed
        FROM {REQUESTS} s JOIN {_CONTROL_COPY} c USING (notification_number)"""
    for name in REQUEST_COLUMNS[1:]
)

_TEXT_METRICS = """
    count(*) FILTER (regexp_full_match(v, ' *')) AS blank_count,
    count(*) FILTER ((v LIKE ' %' OR v LIKE '% ') AND regexp_matches(v, '[^ ]')) AS padded_count,
    max(length(v))::INT AS max_length"""

REQUEST_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
               count(DISTINCT v) AS distinct_count,
               {_TEXT_METRICS if data_type == "string" else "NULL, NULL, NULL"}
        FROM (SELECT {name} AS v FROM {REQUESTS})"""
    for name, data_type in REQUEST_TYPES.items()
)

REQUEST_RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT notification_number, '{rule}' AS rule_name FROM {REQUESTS} WHERE {condition}"
    for rule, condition in {
        "bad_number": "NOT regexp_full_match(notification_number, '[0-9]{12}')",
        "no_creation_time": "creation_timestamp IS NULL",
        "completed_before_created": "completion_timestamp < creation_timestamp",
        "one_coordinate": "(latitude IS NULL) != (longitude IS NULL)",
        "outside_region": f"{LOCATED} AND NOT ({IN_REGION})",
        "swapped_coordinates": "latitude BETWEEN 16 AND 23 AND longitude BETWEEN -29 AND -24",
        "wrong_sign": "longitude BETWEEN 16 AND 23 AND latitude BETWEEN 24 AND 29",
    }.items()
)
