-- NPM packages ranked by distinct direct dependents in the newest snapshot, first 100.
WITH latest AS (
    SELECT * FROM dependency_edges
    WHERE CAST(snapshot_at AS DATE) = (SELECT CAST(max(snapshot_at) AS DATE) FROM dependency_edges)
), counts AS (
    SELECT name, count(DISTINCT dependent_name) AS dependent_count
    FROM latest WHERE system = 'NPM' AND minimum_depth = 1 AND name IS NOT NULL
    GROUP BY name
)
SELECT CAST(row_number() OVER (ORDER BY dependent_count DESC, name) AS INTEGER) AS position, name, dependent_count
FROM counts
ORDER BY dependent_count DESC, name
LIMIT 100
