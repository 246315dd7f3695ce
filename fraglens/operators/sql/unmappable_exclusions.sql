-- on: chain/weekly_chain
-- Packages excluded as unmappable.
SELECT ecosystem, package_name, repository_url, mapping_bucket, mapping_points FROM packages WHERE exclusion_reason = 'unmappable'
