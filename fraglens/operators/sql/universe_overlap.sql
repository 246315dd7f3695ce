-- on: chain/weekly_chain
-- Per ecosystem: distinct previous names, how many the fresh ranking keeps, their ratio and the 0.95 gate.
, kept AS (
    SELECT e.ecosystem,
           count(DISTINCT p.name) AS previous_count,
           count(DISTINCT CASE WHEN f.name IS NOT NULL THEN p.name END) AS kept_count
    FROM (VALUES ('npm'), ('pypi')) e(ecosystem)
    LEFT JOIN previous p ON p.ecosystem = e.ecosystem AND p.pos <= 100
    LEFT JOIN (SELECT DISTINCT ecosystem, name FROM fresh WHERE position <= 100) f ON f.ecosystem = p.ecosystem AND f.name = p.name
    GROUP BY e.ecosystem
)
SELECT ecosystem, CAST(previous_count AS BIGINT) AS previous_count, CAST(kept_count AS BIGINT) AS kept_count,
       CASE WHEN previous_count = 0 THEN 1.0 ELSE kept_count / previous_count END AS overlap,
       previous_count = 0 OR kept_count / previous_count >= 0.95 AS accepted
FROM kept
