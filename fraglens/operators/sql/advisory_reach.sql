WITH affected AS (
    SELECT DISTINCT advisory_id, lower(trim(ecosystem)) AS ecosystem,
        CASE WHEN lower(trim(ecosystem)) = 'pypi' THEN regexp_replace(lower(trim(package_name)), '[-_.]+', '-', 'g')
             ELSE lower(trim(package_name)) END AS package_name
    FROM package_advisories
), direct AS (
    SELECT DISTINCT lower(system) AS ecosystem, dependent_name,
        CASE WHEN system = 'PYPI' THEN regexp_replace(lower(trim(name)), '[-_.]+', '-', 'g')
             ELSE lower(trim(name)) END AS package_name
    FROM dependency_edges
    WHERE CAST(snapshot_at AS DATE) = (SELECT CAST(max(snapshot_at) AS DATE) FROM dependency_edges)
        AND minimum_depth = 1 AND name IS NOT NULL AND system IN ('NPM', 'PYPI')
), counted AS (
    SELECT a.advisory_id, count(DISTINCT (a.ecosystem, a.package_name)) AS affected_packages,
        count(DISTINCT CASE WHEN d.dependent_name IS NOT NULL THEN (d.ecosystem, d.dependent_name) END) AS direct_dependents
    FROM affected a LEFT JOIN direct d USING (ecosystem, package_name)
    GROUP BY a.advisory_id
)
SELECT c.advisory_id,
    CASE upper(v.severity) WHEN 'MEDIUM' THEN 'MODERATE' WHEN 'LOW' THEN 'LOW' WHEN 'MODERATE' THEN 'MODERATE'
        WHEN 'HIGH' THEN 'HIGH' WHEN 'CRITICAL' THEN 'CRITICAL' END AS severity,
    v.published_at, c.affected_packages, c.direct_dependents
FROM counted c LEFT JOIN advisories v USING (advisory_id)
