-- on: chain/weekly_chain
-- Mapping points, bucket and monorepo flag per staged package.
SELECT ecosystem, package_name, u AS repository_url, mapping_points, eff AS effective_points, mapping_bucket, is_monorepo FROM mapping
