-- Packages of the anchor week that each risk floor would let through, and the least floor that flags 1 % at most.
WITH scored AS (
    SELECT DISTINCT ecosystem, package_name, risk_score,
           confidence IN ('medium', 'high') AND signals_above_threshold >= 2 AND non_paired_signals_above_threshold >= 1
           AND importance_percentile_within_eligible >= 75 AS fits
    FROM stored_scores WHERE snapshot_week = DATE '2026-04-20' AND ecosystem IN ('npm', 'pypi')
), floors AS (
    SELECT f.risk_floor, count(*) FILTER (WHERE fits AND risk_score >= risk_floor AND ecosystem = 'npm') AS npm_passing,
           count(*) FILTER (WHERE fits AND risk_score >= risk_floor AND ecosystem = 'pypi') AS pypi_passing, count(package_name) AS total
    FROM (SELECT unnest(range(101))::INTEGER AS risk_floor) f LEFT JOIN scored ON true GROUP BY f.risk_floor
), shares AS (
    SELECT *, CASE WHEN total > 0 THEN (npm_passing + pypi_passing) / total ELSE 0.0 END AS share FROM floors
)
SELECT risk_floor, npm_passing, pypi_passing, share, risk_floor = (SELECT min(risk_floor) FROM shares WHERE share <= 0.01) AS suggested
FROM shares
