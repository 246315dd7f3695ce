-- Per repository: top contributor's share of positive contributions (4 dp) and the contributor rows.
WITH agg AS (
    SELECT lower(trim(repo_url)) AS repo_url,
           count(*) FILTER (WHERE contributions > 0) AS n,
           max(contributions) FILTER (WHERE contributions > 0) AS top,
           sum(contributions) FILTER (WHERE contributions > 0) AS total
    FROM contributions GROUP BY 1
)
SELECT repo_url,
       CASE WHEN n = 0 THEN NULL ELSE round(top / total, 4) END AS top_contributor_share_all_time,
       n AS contributors_all_time
FROM agg
