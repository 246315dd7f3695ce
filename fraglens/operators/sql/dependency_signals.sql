-- on: chain/weekly_chain
-- One reach row per tracked-list entry with the registry's repository URL.
SELECT ecosystem, package_name, dependent_count, source_repo_url, CAST(transitive_vuln_count AS BIGINT) AS transitive_vuln_count FROM deps
