-- One record per canonical repository URL from the latest ok, parsable repository documents.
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
           fetched_at, fetch_id, CAST(payload AS JSON) AS j
    FROM latest
    WHERE source_name = 'github_repos' AND outcome = 'ok' AND payload IS NOT NULL AND regexp_matches(payload, '\S')
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
), one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM docs
        WHERE repo_url IS NOT NULL
    ) WHERE rn = 1
)
SELECT repo_url,
       TRY_CAST(j ->> 'id' AS BIGINT) AS repo_id,
       j ->> 'default_branch' AS default_branch,
       coalesce(TRY_CAST(j ->> 'archived' AS BOOLEAN), false) AS is_archived,
       coalesce(TRY_CAST(j ->> 'disabled' AS BOOLEAN), false) AS is_disabled,
       coalesce(TRY_CAST(j ->> 'stargazers_count' AS BIGINT), 0) AS stars,
       j ->> 'language' AS primary_language,
       lower(coalesce(nullif(trim(j ->> '$.owner.login'), ''), split_part(repo_url, '/', 4))) AS owner_login,
       0 AS manifest_count
FROM one
