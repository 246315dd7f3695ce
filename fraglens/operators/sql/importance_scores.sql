-- on: chain/weekly_chain
-- Weighted importance and its percentile per eligible package.
SELECT ecosystem, package_name, importance_score, importance_percentile_within_eligible FROM importance
