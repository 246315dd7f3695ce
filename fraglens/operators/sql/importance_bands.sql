-- on: chain/weekly_chain
-- Importance band and strong-signal count per leaderboard row.
SELECT ecosystem, package_name,
       CASE WHEN round(importance_percentile_within_eligible, 4) >= 90 THEN 'top_10'
            WHEN round(importance_percentile_within_eligible, 4) >= 75 THEN 'top_25'
            WHEN round(importance_percentile_within_eligible, 4) >= 50 THEN 'top_50' ELSE 'below_50' END AS importance_band,
       signals_above_threshold AS strong_signals, severity_tier = 'Unrated' AS low_evidence
FROM scores
