-- on: chain/weekly_chain
-- Scored and flagged packages per confidence level, and repositories with commit and contributor signals.
, targets AS (
    SELECT DISTINCT repository_url AS repo_url FROM registry WHERE repository_url IS NOT NULL
),
target_signals AS (
    SELECT t.repo_url, c.top_contributor_share_365d, k.top_contributor_share_all_time
    FROM targets t LEFT JOIN commits c USING (repo_url) LEFT JOIN contrib k USING (repo_url)
)
SELECT 'confidence:' || confidence AS group_name, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE flagged) AS BIGINT) AS matching
FROM scores GROUP BY confidence
UNION ALL
SELECT 'commit_signal', count(*), count(top_contributor_share_365d) FROM target_signals
UNION ALL
SELECT 'contributor_signal', count(*), count(top_contributor_share_all_time) FROM target_signals
