-- Every landed fetch classified as parsed, malformed or empty, with the row extraction reads marked.
WITH latest AS (
    SELECT fetch_id FROM (
        SELECT fetch_id, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
)
SELECT l.fetch_id, l.source_name, l.target, l.outcome,
       CASE WHEN l.outcome IS DISTINCT FROM 'ok' OR l.payload IS NULL OR trim(l.payload) = '' THEN 'empty'
            WHEN (CASE WHEN json_valid(l.payload) THEN json_type(l.payload) END) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            ELSE 'parsed' END AS status,
       latest.fetch_id IS NOT NULL AS is_latest
FROM landed_payloads l LEFT JOIN latest USING (fetch_id)
