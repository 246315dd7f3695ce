-- One posture record per canonical repository; a not-found response keeps a row with no score.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
), docs AS (
    SELECT CASE WHEN trim(target) <> '' AND instr((lower(trim(target)) || '/'), 'github.com') > 0 AND substr((lower(trim(target)) || '/'), instr((lower(trim(target)) || '/'), 'github.com') + 10, 1) IN ('/', ':')
                 AND regexp_full_match(split_part(substr((lower(trim(target)) || '/'), instr((lower(trim(target)) || '/'), 'github.com') + 11), '/', 1), '[a-z0-9_.-]+')
                 AND regexp_full_match(regexp_replace(split_part(split_part(split_part(substr((lower(trim(target)) || '/'), instr((lower(trim(target)) || '/'), 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', ''), '[a-z0-9_.-]+')
                THEN 'https://github.com/'
                     || split_part(substr((lower(trim(target)) || '/'), instr((lower(trim(target)) || '/'), 'github.com') + 11), '/', 1) || '/'
                     || regexp_replace(split_part(split_part(split_part(substr((lower(trim(target)) || '/'), instr((lower(trim(target)) || '/'), 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', '')
           END AS repo_url,
           fetched_at, fetch_id, outcome,
           outcome = 'ok' AND payload IS NOT NULL AND regexp_matches(payload, '\S') AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT' AS parsed,
           payload
    FROM latest WHERE source_name = 'openssf_scorecard'
), one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM docs
        WHERE repo_url IS NOT NULL AND (parsed OR outcome = 'missing')
    ) WHERE rn = 1
)
SELECT repo_url,
       CASE WHEN json_type(payload, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(payload, '$.score') AS DOUBLE) END AS aggregate_score,
       coalesce(json_array_length(payload, '$.checks'), 0) AS check_count,
       CAST(TRY_CAST(payload ->> '$.date' AS TIMESTAMPTZ) AS DATE) AS scorecard_date
FROM one WHERE parsed
UNION ALL
SELECT repo_url, NULL, 0, NULL FROM one WHERE NOT parsed
