-- Outsider issues opened in [T-180d, T): no pull requests, bots or maintainers; earliest copy per issue.
WITH e AS (
    SELECT lower(trim(repo_url)) AS repo_url, number, created_at, user_login
    FROM repo_issues
    WHERE created_at >= TIMESTAMP '2026-04-20 00:00:00' - INTERVAL 180 DAY
      AND created_at < TIMESTAMP '2026-04-20 00:00:00'
      AND NOT coalesce(is_pull_request, false)
      AND NOT coalesce(lower(user_type) = 'bot', false)
      AND NOT coalesce(lower(user_login) LIKE '%[bot]', false)
      AND NOT coalesce(upper(trim(author_association)) IN ('OWNER', 'MEMBER', 'COLLABORATOR'), false)
)
SELECT repo_url, number, min(created_at) AS created_at, (min({'c': created_at, 'u': user_login})).u AS user_login
FROM e GROUP BY repo_url, number
