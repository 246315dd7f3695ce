-- on: chain/weekly_chain
-- Exclusion reason, eligibility and age per staged package.
SELECT ecosystem, package_name, DATE '2026-04-20' AS snapshot_week, age_months, is_eligible, exclusion_reason, is_reduced_confidence_age FROM eligibility
