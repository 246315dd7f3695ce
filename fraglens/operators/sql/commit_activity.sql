-- Per repository: commits in [T-365d, T), distinct authors, top author's share (4 dp), last commit date.
WITH ident AS (
    SELECT DISTINCT
        lower(trim(repo_url)) AS repo_url, sha,
        lower(CASE WHEN trim(author_login) <> '' THEN 'user:' || author_login
                   WHEN trim(author_email) <> '' THEN 'email:' || author_email
                   WHEN trim(author_name) <> '' THEN 'name:' || trim(author_name) END) AS author_key,
        coalesce(authored_at, committed_at) AS commit_at
    FROM commit_log
), win AS (
    SELECT * FROM ident
    WHERE commit_at >= TIMESTAMP '2026-04-20 00:00:00' - INTERVAL 365 DAY AND commit_at < TIMESTAMP '2026-04-20 00:00:00'
), per_author AS (
    SELECT repo_url, author_key, count(*) AS n FROM win WHERE author_key IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT repo_url, count(*) AS commits, max(commit_at) AS last_at FROM win GROUP BY ALL
), tops AS (
    SELECT repo_url, count(*) AS authors, max(n) AS top FROM per_author GROUP BY ALL
)
SELECT r.repo_url,
       CAST(t.last_at AS DATE) AS last_commit_date,
       coalesce(t.commits, 0) AS commits_last_365d,
       coalesce(tops.authors, 0) AS unique_contributors_last_365d,
       round(tops.top / t.commits, 4) AS top_contributor_share_365d
FROM (SELECT DISTINCT repo_url FROM ident) r
LEFT JOIN totals t USING (repo_url)
LEFT JOIN tops USING (repo_url)
