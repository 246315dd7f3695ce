-- The stored package lists (npm and pypi): first 100 entries each, names kept, non-integer counts NULL.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
), docs AS (
    SELECT target AS ecosystem, CAST(payload AS JSON) AS j FROM latest
    WHERE source_name = 'universe_list' AND target IN ('npm', 'pypi') AND outcome = 'ok' AND payload IS NOT NULL
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
), entries AS (
    SELECT ecosystem, e.pos, e.entry
    FROM docs, LATERAL (
        SELECT generate_subscripts(CAST(json_extract(j, '$.packages') AS JSON[]), 1) AS pos,
               unnest(CAST(json_extract(j, '$.packages') AS JSON[])) AS entry
    ) e
    WHERE e.pos <= 100
), parsed AS (
    SELECT ecosystem, pos,
           CASE WHEN json_type(entry) = 'OBJECT' THEN entry ->> 'name'
                WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$' END AS name,
           CASE WHEN json_type(entry) = 'OBJECT' AND json_type(entry, '$.dependent_count') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(entry, '$.dependent_count') AS BIGINT) END AS dependent_count
    FROM entries
)
SELECT ecosystem, CAST(row_number() OVER (PARTITION BY ecosystem ORDER BY pos) AS INTEGER) AS position, name, dependent_count
FROM parsed WHERE name IS NOT NULL
