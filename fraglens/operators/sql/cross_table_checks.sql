-- on: chain/weekly_chain
-- Flagged packages that are not eligible, and staged packages whose unknown reach gained a log value.
SELECT 'package_scores' AS table_name, 'flagged_not_eligible' AS check_name,
       CAST(count(*) FILTER (WHERE NOT coalesce(p.is_eligible, false)) AS BIGINT) AS violations
FROM scores s LEFT JOIN packages p USING (ecosystem, package_name)
WHERE s.flagged
UNION ALL
SELECT 'importance_inputs', 'reach_filled_in',
       CAST(count(*) FILTER (WHERE dependent_count IS NULL AND log_dependency_reach IS NOT NULL) AS BIGINT)
FROM inputs
