-- on: chain/weekly_chain
-- Per-ecosystem percentiles of the importance inputs among eligible packages.
SELECT ecosystem, package_name, reach_percentile, downloads_percentile, exposure_percentile FROM percentiles
