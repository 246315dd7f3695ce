-- Runs of a methodology's weeks in which a package keeps its severity tier.
WITH weeks AS (
    SELECT methodology_version, snapshot_week, row_number() OVER (PARTITION BY methodology_version ORDER BY snapshot_week) AS n
    FROM (SELECT DISTINCT methodology_version, snapshot_week FROM stored_scores)
), rows AS (
    SELECT DISTINCT s.ecosystem, s.package_name, s.methodology_version, s.snapshot_week, s.severity_tier, w.n
    FROM stored_scores s JOIN weeks w USING (methodology_version, snapshot_week)
), starts AS (
    SELECT *, lag(n) OVER p IS DISTINCT FROM n - 1 OR lag(severity_tier) OVER p IS DISTINCT FROM severity_tier AS first
    FROM rows WINDOW p AS (PARTITION BY ecosystem, package_name, methodology_version ORDER BY n)
), runs AS (
    SELECT *, count(*) FILTER (WHERE first) OVER (PARTITION BY ecosystem, package_name, methodology_version ORDER BY n) AS run FROM starts
)
SELECT ecosystem, package_name, methodology_version, min(snapshot_week) AS from_week, max(snapshot_week) AS to_week,
       any_value(severity_tier) AS severity_tier, count(*) AS weeks
FROM runs GROUP BY ecosystem, package_name, methodology_version, run
