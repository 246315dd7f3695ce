-- Edges dated on the UTC day of the newest snapshot, repeated rows kept.
SELECT snapshot_at, system, name, dependent_name, minimum_depth
FROM dependency_edges
WHERE CAST(snapshot_at AS DATE) = (SELECT CAST(max(snapshot_at) AS DATE) FROM dependency_edges)
