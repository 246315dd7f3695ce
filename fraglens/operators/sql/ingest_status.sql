-- Each source's run graded ok, degraded or failed from its per-target outcomes.
WITH a AS (
    SELECT source_name,
           count(*) AS attempted,
           count(*) FILTER (WHERE usable) AS usable,
           count(*) FILTER (WHERE raised) AS errors,
           count(*) FILTER (WHERE emitted) AS row_count,
           coalesce(bool_or(truncated), false) AS truncated,
           max(recorded_at) AS last_at
    FROM ingest_outcomes GROUP BY source_name
), g AS (
    SELECT *,
           attempted = 0 OR row_count = 0 OR errors = attempted AS failed,
           usable / attempted < 0.90 OR errors / attempted > 1.0 - 0.90 AS ratio_rule
    FROM a
), s AS (
    SELECT *, CASE WHEN failed THEN 'failed' WHEN ratio_rule OR truncated THEN 'degraded' ELSE 'ok' END AS status
    FROM g
)
SELECT source_name, status, status <> 'ok' AS stale,
       CAST(CASE WHEN failed THEN 1 ELSE (CASE WHEN ratio_rule THEN 1 ELSE 0 END) + (CASE WHEN truncated THEN 1 ELSE 0 END) END AS BIGINT)
           AS failure_count,
       row_count,
       CASE WHEN status = 'ok' THEN last_at END AS last_success_at
FROM s
