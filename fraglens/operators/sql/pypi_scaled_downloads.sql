-- 90-day PyPI downloads as 3 x last month; a missing fetch gives 0, a failed or malformed one NULL.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
), dl AS (
    SELECT target,
           CASE WHEN outcome = 'missing' THEN 0
                WHEN outcome = 'ok' AND payload IS NOT NULL AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
                THEN 3 * TRY_CAST(json_extract_string(payload, '$.data.last_month') AS BIGINT) END AS downloads_90d
    FROM latest WHERE source_name = 'pypi_downloads'
)
SELECT l.target AS package_name, dl.downloads_90d
FROM latest l LEFT JOIN dl USING (target)
WHERE l.source_name = 'pypi_registry'
