-- Downloads over [T-90d, T-1d] per tracked npm package, each (package, day) once at its greatest value.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
), tracked AS (
    SELECT target AS package_name FROM latest
    WHERE source_name = 'npm_registry' AND outcome = 'ok' AND payload IS NOT NULL AND regexp_matches(payload, '\S')
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
), per_day AS (
    SELECT package_name, day, max(downloads) AS downloads FROM daily_downloads
    WHERE day >= DATE '2026-04-20' - INTERVAL 90 DAY AND day < DATE '2026-04-20'
    GROUP BY ALL
)
SELECT t.package_name, CAST(coalesce(sum(p.downloads), 0) AS BIGINT) AS downloads_90d
FROM tracked t LEFT JOIN per_day p USING (package_name)
GROUP BY t.package_name
