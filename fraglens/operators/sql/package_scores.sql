-- on: chain/weekly_chain
-- The weekly score table, scores rounded to 4 decimals.
SELECT DATE '2026-04-20' AS snapshot_week, '0.5.0' AS methodology_version, r.ecosystem, r.package_name,
       round(r.importance_score, 4) AS importance_score, round(r.fragility_score, 4) AS fragility_score,
       round(r.risk_score, 4) AS risk_score, r.severity_tier, f.flag_reason IS NULL AS flagged, r.confidence,
       r.importance_rank_within_ecosystem, round(r.importance_percentile_within_eligible, 4) AS importance_percentile_within_eligible,
       r.signals_above_threshold, r.non_paired_signals_above_threshold
FROM ranked r JOIN flags f USING (ecosystem, package_name)
