-- on: chain/weekly_chain
-- Every scored package with slug and primary finding.
SELECT s.ecosystem, s.package_name,
       s.ecosystem || '-' || replace(replace(regexp_replace(s.package_name, '^@', ''), '/', '__'), ' ', '-') AS slug,
       s.importance_rank_within_ecosystem AS rank_within_ecosystem, round(s.importance_score, 4) AS importance_score,
       round(s.fragility_score, 4) AS fragility_score, round(s.risk_score, 4) AS risk_score,
       round(s.importance_percentile_within_eligible, 4) AS importance_percentile, s.severity_tier, s.confidence,
       s.flagged, s.signals_above_threshold, pf.signal_name
FROM scores s LEFT JOIN primary_findings pf USING (ecosystem, package_name)
