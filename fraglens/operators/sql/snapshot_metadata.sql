-- on: chain/weekly_chain
-- Packages per ecosystem with the sorted 'source:status' list of this week's graded sources.
, source_status AS (
    SELECT source_name,
           CASE WHEN attempted = 0 OR row_count = 0 OR errors = attempted THEN 'failed'
                WHEN usable / attempted < 0.90 OR errors / attempted > 1.0 - 0.90 OR truncated THEN 'degraded'
                ELSE 'ok' END AS status
    FROM (SELECT source_name, count(*) AS attempted, count(*) FILTER (WHERE usable) AS usable,
                 count(*) FILTER (WHERE raised) AS errors, count(*) FILTER (WHERE emitted) AS row_count,
                 coalesce(bool_or(truncated), false) AS truncated
          FROM ingest_outcomes GROUP BY source_name)
    UNION ALL
    SELECT e.s, 'failed'
    FROM (VALUES ('npm_registry'), ('pypi_registry'), ('deps_dev'), ('github_repos'), ('github_commits'),
                 ('github_releases'), ('github_issues'), ('github_contributors'), ('osv'), ('openssf_scorecard')) e(s)
    WHERE e.s NOT IN (SELECT source_name FROM ingest_outcomes)
)
SELECT ecosystem, DATE '2026-04-20' AS snapshot_week, CAST(count(*) AS BIGINT) AS package_count,
       (SELECT list_sort(list(source_name || ':' || status)) FROM source_status) AS source_statuses
FROM packages GROUP BY ecosystem
