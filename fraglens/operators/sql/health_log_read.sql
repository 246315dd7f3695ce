-- Trusted telemetry lines of week 2026-04-20: complete JSON objects with known keys and a known status.
WITH w AS (
    SELECT seq, line FROM health_log
    WHERE week = DATE '2026-04-20' AND trim(line) <> '' AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'
), k AS (
    SELECT seq, CAST(line AS JSON) AS j FROM w
    WHERE list_bool_and(list_transform(json_keys(line), lambda k: k IN (
        'source_name', 'status', 'last_success_at', 'stale', 'failure_count', 'note', 'latency_ms', 'row_count', 'window')))
      AND line ->> 'status' IN ('ok', 'degraded', 'failed')
)
SELECT seq,
       j ->> 'source_name' AS source_name,
       j ->> 'status' AS status,
       CAST(TRY_CAST(j ->> 'last_success_at' AS TIMESTAMPTZ) AS TIMESTAMP) AS last_success_at,
       TRY_CAST(j ->> 'stale' AS BOOLEAN) AS stale,
       TRY_CAST(j ->> 'failure_count' AS BIGINT) AS failure_count,
       j ->> 'note' AS note,
       TRY_CAST(j ->> 'latency_ms' AS DOUBLE) AS latency_ms,
       TRY_CAST(j ->> 'row_count' AS BIGINT) AS row_count,
       j ->> 'window' AS "window"
FROM k
