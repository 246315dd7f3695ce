-- Advisories and flagged packages that reach each dependent package in the newest snapshot.
WITH used AS (
    SELECT CASE system WHEN 'NPM' THEN 'npm' ELSE 'pypi' END AS ecosystem, dependent_name,
           CASE system WHEN 'NPM' THEN lower(trim(name)) ELSE regexp_replace(lower(trim(name)), '[-_.]+', '-', 'g') END AS package_name,
           minimum_depth = 1 AS direct
    FROM dependency_edges
    WHERE system IN ('NPM', 'PYPI') AND name IS NOT NULL
      AND CAST(snapshot_at AS DATE) = (SELECT CAST(max(snapshot_at) AS DATE) FROM dependency_edges)
), links AS (
    SELECT lower(trim(ecosystem)) AS ecosystem, advisory_id,
           CASE WHEN lower(trim(ecosystem)) = 'pypi' THEN regexp_replace(lower(trim(package_name)), '[-_.]+', '-', 'g')
                ELSE lower(trim(package_name)) END AS package_name
    FROM package_advisories
), warned AS (
    SELECT u.ecosystem, u.dependent_name, l.advisory_id, bool_or(u.direct) AS direct,
           max(CASE upper(trim(a.severity)) WHEN 'LOW' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'MODERATE' THEN 2 WHEN 'HIGH' THEN 3
               WHEN 'CRITICAL' THEN 4 END) AS level
    FROM used u JOIN links l USING (ecosystem, package_name) LEFT JOIN advisories a USING (advisory_id) GROUP BY ALL
), counted AS (
    SELECT ecosystem, dependent_name, count(*) AS advisories, count(*) FILTER (WHERE NOT direct) AS indirect_advisories, max(level) AS level
    FROM warned GROUP BY ALL
), flagged AS (
    SELECT ecosystem, dependent_name, count(*) AS n, first(package_name ORDER BY risk_score DESC, package_name) AS riskiest
    FROM (SELECT DISTINCT u.ecosystem, u.dependent_name, package_name, s.risk_score FROM used u JOIN stored_scores s USING (ecosystem, package_name)
          WHERE s.snapshot_week = DATE '2026-04-20' AND s.flagged)
    GROUP BY ALL
)
SELECT ecosystem, dependent_name, coalesce(advisories, 0) AS advisories, coalesce(indirect_advisories, 0) AS indirect_advisories,
       CASE level WHEN 1 THEN 'LOW' WHEN 2 THEN 'MODERATE' WHEN 3 THEN 'HIGH' WHEN 4 THEN 'CRITICAL' END AS worst_severity,
       coalesce(n, 0) AS flagged_dependencies, riskiest AS riskiest_dependency
FROM counted FULL JOIN flagged USING (ecosystem, dependent_name)
