-- on: chain/weekly_chain
-- Packages excluded as archived or deprecated.
SELECT ecosystem, package_name, is_deprecated, is_archived, repository_url FROM packages WHERE exclusion_reason = 'archived_deprecated'
