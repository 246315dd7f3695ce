-- on: chain/weekly_chain
-- Scored packages per required ecosystem against the minimum of 50.
SELECT e.ecosystem, coalesce(c.n, 0) AS scored, CASE WHEN coalesce(c.n, 0) < 50 THEN 1 ELSE 0 END AS violations
FROM (VALUES ('npm'), ('pypi')) e(ecosystem) LEFT JOIN (SELECT ecosystem, count(*) AS n FROM scores GROUP BY ALL) c USING (ecosystem)
