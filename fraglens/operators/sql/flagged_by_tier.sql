-- on: chain/weekly_chain
-- Flagged count per ecosystem and tier.
SELECT ecosystem, severity_tier, count(*) AS flagged_count FROM scores WHERE flagged GROUP BY ALL
