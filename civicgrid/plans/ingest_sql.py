"""DuckDB SQL equivalents of the ingestion jobs."""

from civicgrid.plans.shared_sql import (
    REQUESTS,
    STORED_REQUESTS,
    with_utc_timestamps,
    nullify_non_finite,
)

# Each data line with its trimmed fields ``f``, two parsed ``times`` and any rejection ``reason``.
VALIDATED_LINES = r"""(
    SELECT *,
           [nullif(nullif(trim(if(raw LIKE '"%",', replace(raw[2:-3], '""', '"'), raw[:-2]), ' '),
                          ''), 'NA')
            FOR raw IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),')] AS f,
           [if(t SIMILAR TO '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?',
               make_timestamp(epoch_us(try_cast(if(len(t) = 19, t || 'Z', t) AS TIMESTAMPTZ))),
               NULL)
            FOR t IN [f[4], f[5]]] AS times,
           CASE WHEN len(f) != 16 THEN 'field_count'
                WHEN f[2] IS NULL THEN 'missing_key'
                WHEN list_count(times) < list_count([f[4], f[5]]) THEN 'bad_time'
                WHEN NOT list_bool_and(
                    [regexp_full_match(n, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     FOR n IN [f[3], f[15], f[16]]]) THEN 'bad_number' END AS reason
    FROM request_lines WHERE line_no != 1 AND line_text != '')"""

REQUEST_CSV_REJECTS = f"""
    SELECT file_name, line_no, reason, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"""

LATEST_UPDATES = f"""(
    FROM {with_utc_timestamps("request_updates")}
    QUALIFY row_number() OVER (
        PARTITION BY notification_number ORDER BY changed_at DESC, update_id DESC) = 1)"""

UPSERT_REQUEST_UPDATES = f"""
    WITH newest AS (SELECT * EXCLUDE (update_id, changed_at) FROM {LATEST_UPDATES}),
    changed AS (FROM {nullify_non_finite("newest")} EXCEPT FROM {REQUESTS})
    SELECT *, if(notification_number IN (SELECT notification_number FROM service_requests),
                 'updated', 'inserted') AS outcome
    FROM newest SEMI JOIN changed USING (notification_number)
    UNION ALL
    SELECT *, 'unchanged' FROM {STORED_REQUESTS} ANTI JOIN changed USING (notification_number)"""
