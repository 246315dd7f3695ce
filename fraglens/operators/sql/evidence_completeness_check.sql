-- on: chain/weekly_chain
-- Packages whose evidence lacks exactly seven distinct signals, and contributions missing or outside 0..100.
SELECT 'package_evidence' AS table_name, 'seven_signals_per_package' AS check_name,
       CAST(count(*) FILTER (WHERE n <> 7) AS BIGINT) AS violations
FROM (SELECT ecosystem, package_name, count(DISTINCT signal_name) AS n FROM signals_long GROUP BY ALL)
UNION ALL
SELECT 'package_evidence', 'contribution_out_of_range',
       CAST(count(*) FILTER (WHERE v < 0 OR v > 100) AS BIGINT) FROM signals_long
UNION ALL
SELECT 'package_evidence', 'contribution_missing', CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT)
FROM signals_long
