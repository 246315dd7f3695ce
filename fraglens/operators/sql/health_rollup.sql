-- Live mode: unhealthy sources and unhealthy critical sources of this week's source table.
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
, graded AS (SELECT source_name, status, status <> 'ok' AS stale,
       CAST(CASE WHEN failed THEN 1 ELSE (CASE WHEN ratio_rule THEN 1 ELSE 0 END) + (CASE WHEN truncated THEN 1 ELSE 0 END) END AS BIGINT)
           AS failure_count,
       row_count,
       CASE WHEN status = 'ok' THEN last_at END AS last_success_at
FROM s
), expected(source_name) AS (VALUES ('npm_registry'), ('pypi_registry'), ('deps_dev'), ('github_repos'), ('github_commits'), ('github_releases'), ('github_issues'), ('github_contributors'), ('osv'), ('openssf_scorecard')), allrows AS (
    SELECT * FROM graded
    UNION ALL
    SELECT source_name, 'failed', true, 1, 0, NULL FROM expected WHERE source_name NOT IN (SELECT source_name FROM graded)
)
, run AS (SELECT source_name, DATE '2026-04-20' AS snapshot_week,
       CASE WHEN source_name LIKE 'github\_%' ESCAPE '\' THEN 'repo'
            WHEN source_name = 'deps_dev' THEN 'dependency_graph'
            WHEN source_name = 'osv' THEN 'security'
            WHEN source_name = 'openssf_scorecard' THEN 'repo_posture'
            ELSE 'registry' END AS source_category,
       status, stale, failure_count, row_count, last_success_at
FROM allrows)
SELECT count(*) FILTER (WHERE u) AS unhealthy_sources,
       count(*) FILTER (WHERE u AND source_name IN ('npm_registry', 'pypi_registry', 'deps_dev', 'github_repos'))
           AS critical_unhealthy_sources
FROM (SELECT *, status <> 'ok' OR coalesce(stale, false) OR coalesce(failure_count > 0, false)
                OR coalesce(row_count = 0, true) AS u FROM run)
