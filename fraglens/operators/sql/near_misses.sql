-- on: chain/weekly_chain
-- Risky-looking packages that were not flagged, with the gate that stopped them.
SELECT CAST(row_number() OVER (ORDER BY s.importance_score DESC, s.risk_score DESC, s.package_name) AS INTEGER) AS row_order,
       s.ecosystem, s.package_name, round(s.importance_score, 1) AS importance_score, round(s.fragility_score, 1) AS fragility_score,
       round(s.risk_score, 1) AS risk_score, s.severity_tier, f.flag_reason AS reason
FROM scores s JOIN flags f USING (ecosystem, package_name)
WHERE NOT s.flagged AND (s.severity_tier IN ('Elevated', 'High', 'Critical') OR s.fragility_score >= 40)
