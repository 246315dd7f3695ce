-- on: chain/weekly_chain
-- The five headline findings, interleaving ecosystems.
SELECT CAST(row_number() OVER (ORDER BY eco_rank, risk_score DESC, ecosystem) AS INTEGER) AS finding_rank,
       DATE '2026-04-20' AS snapshot_week, ecosystem, package_name,
       ecosystem || '-' || replace(replace(regexp_replace(package_name, '^@', ''), '/', '__'), ' ', '-') AS slug,
       severity_tier, risk_score, signal_name
FROM (SELECT s.ecosystem, s.package_name, s.severity_tier, round(s.risk_score, 4) AS risk_score, pf.signal_name,
             row_number() OVER (PARTITION BY s.ecosystem ORDER BY round(s.risk_score, 4) DESC, s.package_name) AS eco_rank
      FROM scores s LEFT JOIN primary_findings pf USING (ecosystem, package_name) WHERE s.flagged)
ORDER BY eco_rank, risk_score DESC, ecosystem
LIMIT 5
