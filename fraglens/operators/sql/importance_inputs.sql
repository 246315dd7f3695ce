-- on: chain/weekly_chain
-- Log-scaled downloads, reach and exposure per staged package.
SELECT ecosystem, package_name, downloads_90d, dependent_count, CAST(security_exposure_count AS BIGINT) AS security_exposure_count, log_download_volume, log_dependency_reach, log_security_exposure FROM inputs
