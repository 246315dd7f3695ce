-- on: chain/weekly_chain
-- Rank per ecosystem by tier, risk, importance and name.
SELECT ecosystem, package_name, importance_rank_within_ecosystem FROM ranked
