-- Days from each eligible issue to the first reply before T by a non-bot maintainer other than its author.
WITH e AS (
    SELECT lower(trim(repo_url)) AS repo_url, number, created_at, user_login
    FROM repo_issues
    WHERE created_at >= TIMESTAMP '2026-04-20 00:00:00' - INTERVAL 180 DAY
      AND created_at < TIMESTAMP '2026-04-20 00:00:00'
      AND NOT coalesce(is_pull_request, false)
      AND NOT coalesce(lower(user_type) = 'bot', false)
      AND NOT coalesce(lower(user_login) LIKE '%[bot]', false)
      AND NOT coalesce(upper(trim(author_association)) IN ('OWNER', 'MEMBER', 'COLLABORATOR'), false)
), i AS (
    SELECT repo_url, number, min(created_at) AS created_at, (min({'c': created_at, 'u': user_login})).u AS user_login
    FROM e GROUP BY repo_url, number
), c AS (
    SELECT lower(trim(repo_url)) AS repo_url, number, user_login, created_at
    FROM issue_comments
    WHERE created_at < TIMESTAMP '2026-04-20 00:00:00'
      AND user_login IS NOT NULL
      AND upper(trim(author_association)) IN ('OWNER', 'MEMBER', 'COLLABORATOR')
      AND NOT coalesce(lower(user_type) = 'bot', false)
      AND NOT lower(user_login) LIKE '%[bot]'
), first AS (
    SELECT i.repo_url, i.number, min(c.created_at) AS reply_at
    FROM i JOIN c ON c.repo_url = i.repo_url AND c.number = i.number
         AND i.user_login IS NOT NULL AND c.user_login <> i.user_login
    GROUP BY ALL
)
SELECT i.repo_url, i.number,
       CASE WHEN f.reply_at IS NOT NULL
            THEN greatest(0.0, (epoch(f.reply_at) - epoch(i.created_at)) / 86400.0) END AS response_days
FROM i LEFT JOIN first f USING (repo_url, number)
