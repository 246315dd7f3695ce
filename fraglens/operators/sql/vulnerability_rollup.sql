-- on: chain/weekly_chain
-- Distinct advisories per staged package and the worst ranked severity among them (LOW < MODERATE < HIGH < CRITICAL).
, links AS (
    SELECT DISTINCT lower(trim(ecosystem)) AS ecosystem,
           CASE WHEN lower(trim(ecosystem)) = 'pypi' THEN regexp_replace(lower(trim(package_name)), '[-_.]+', '-', 'g')
                ELSE lower(trim(package_name)) END AS package_name,
           advisory_id
    FROM package_advisories
),
ranked_links AS (
    SELECT l.ecosystem, l.package_name, l.advisory_id,
           CASE upper(trim(a.severity)) WHEN 'LOW' THEN 0 WHEN 'MEDIUM' THEN 1 WHEN 'MODERATE' THEN 1
                                        WHEN 'HIGH' THEN 2 WHEN 'CRITICAL' THEN 3 END AS sev_rank
    FROM links l LEFT JOIN advisories a USING (advisory_id)
),
per_package AS (
    SELECT ecosystem, package_name, count(DISTINCT advisory_id) AS n, max(sev_rank) AS sev_rank
    FROM ranked_links GROUP BY ALL
)
SELECT r.ecosystem, r.package_name, CAST(coalesce(v.n, 0) AS BIGINT) AS direct_vuln_count,
       CASE v.sev_rank WHEN 0 THEN 'LOW' WHEN 1 THEN 'MODERATE' WHEN 2 THEN 'HIGH' WHEN 3 THEN 'CRITICAL' END AS highest_severity
FROM registry r LEFT JOIN per_package v USING (ecosystem, package_name)
