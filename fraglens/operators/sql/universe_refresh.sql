-- on: chain/weekly_chain
-- The tracked list per ecosystem: the fresh ranking when the overlap gate accepts it, else the whole previous list.
SELECT f.ecosystem, f.position, f.name, CAST(f.dependent_count AS BIGINT) AS dependent_count, 'fresh' AS source, o.overlap
FROM fresh f JOIN overlap o USING (ecosystem)
WHERE o.previous_count = 0 OR o.overlap >= 0.95
UNION ALL
SELECT p.ecosystem, p.position, p.name, p.dependent_count, 'previous' AS source, o.overlap
FROM previous p JOIN overlap o USING (ecosystem)
WHERE NOT (o.previous_count = 0 OR o.overlap >= 0.95)
