-- The first 100 PyPI names of the latest download ranking, in rank order.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
), docs AS (
    SELECT CAST(payload AS JSON) AS j FROM latest
    WHERE source_name = 'download_ranking' AND target = 'pypi' AND outcome = 'ok' AND payload IS NOT NULL
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
)
SELECT CAST(e.pos AS INTEGER) AS position, e.r ->> 'project' AS name, CAST(NULL AS BIGINT) AS dependent_count
FROM docs, LATERAL (
    SELECT generate_subscripts(CAST(json_extract(j, '$.rows') AS JSON[]), 1) AS pos,
           unnest(CAST(json_extract(j, '$.rows') AS JSON[])) AS r
) e
WHERE e.pos <= 100
