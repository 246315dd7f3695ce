-- Unhealthy critical sources of week 2026-04-20 (status not ok, stale, failures or no rows), with their latest note.
WITH w AS (
    SELECT seq, line FROM health_log
    WHERE week = DATE '2026-04-20' AND trim(line) <> '' AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'
), k AS (
    SELECT seq, CAST(line AS JSON) AS j FROM w
    WHERE list_bool_and(list_transform(json_keys(line), lambda k: k IN (
        'source_name', 'status', 'last_success_at', 'stale', 'failure_count', 'note', 'latency_ms', 'row_count', 'window')))
      AND line ->> 'status' IN ('ok', 'degraded', 'failed')
)
, r AS (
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
)
, latest_status AS (
SELECT source_name, status, last_success_at, stale, failure_count, note, latency_ms, row_count
FROM (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY seq DESC) AS rn FROM r) WHERE rn = 1

), expected(source_name) AS (VALUES ('npm_registry'), ('pypi_registry'), ('deps_dev'), ('github_repos'), ('github_commits'),
    ('github_releases'), ('github_issues'), ('github_contributors'), ('osv'), ('openssf_scorecard'))
, expected_status AS (
SELECT source_name, status, stale, failure_count, row_count, last_success_at FROM latest_status
UNION ALL
SELECT source_name, 'failed', true, CAST(1 AS BIGINT), CAST(0 AS BIGINT), CAST(NULL AS TIMESTAMP)
FROM expected WHERE source_name NOT IN (SELECT source_name FROM latest_status WHERE source_name IS NOT NULL)
)
SELECT s.source_name, s.status, l.note
FROM expected_status s LEFT JOIN latest_status l USING (source_name)
WHERE s.source_name IN ('npm_registry', 'pypi_registry', 'deps_dev', 'github_repos')
  AND (s.status IS DISTINCT FROM 'ok' OR coalesce(s.stale, false) OR coalesce(s.failure_count, 0) > 0 OR coalesce(s.row_count, 0) = 0)
ORDER BY s.source_name
LIMIT 20
