-- The fetch later extraction reads: greatest fetched_at per (source, target), ties to the greater fetch_id.
SELECT source_name, target, fetch_id, fetched_at, outcome, payload
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM landed_payloads
) WHERE rn = 1
