-- One record per latest ok, parsable npm registry document.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
), docs AS (
    SELECT target AS package_name, CAST(payload AS JSON) AS j
    FROM latest
    WHERE source_name = 'npm_registry' AND outcome = 'ok' AND payload IS NOT NULL AND regexp_matches(payload, '\S')
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
), v AS (
    SELECT package_name, j,
           coalesce(nullif(j ->> '$."dist-tags".latest', ''), list_max(json_keys(j, '$.versions'))) AS latest_version
    FROM docs
), e AS (
    SELECT *, json_extract(j, '$.versions."' || latest_version || '"') AS ver FROM v
), f AS (
    SELECT *,
        CASE WHEN (ver -> 'repository') IS NOT NULL AND CAST((ver -> 'repository') AS VARCHAR) NOT IN ('""', '{}', '[]', 'null', 'false', '0')
             THEN (ver -> 'repository') ELSE (j -> 'repository') END AS repo,
        CASE WHEN (ver -> 'author') IS NOT NULL AND CAST((ver -> 'author') AS VARCHAR) NOT IN ('""', '{}', '[]', 'null', 'false', '0')
             THEN (ver -> 'author') ELSE (j -> 'author') END AS author,
        CASE WHEN nullif(trim(ver ->> 'homepage'), '') IS NOT NULL THEN ver ->> 'homepage' ELSE j ->> 'homepage' END AS homepage
    FROM e
), g AS (
    SELECT *,
        CASE WHEN json_type(author) = 'OBJECT' THEN author ->> 'name' ELSE author ->> '$' END AS author_name
    FROM f
)
SELECT package_name,
       latest_version,
       CAST(TRY_CAST(j ->> '$.time.created' AS TIMESTAMPTZ) AS DATE) AS first_release_date,
       CAST(TRY_CAST(json_extract_string(j, '$.time."' || latest_version || '"') AS TIMESTAMPTZ) AS DATE) AS latest_release_date,
       CASE WHEN nullif(trim(homepage), '') IS NOT NULL THEN homepage END AS homepage_url,
       CASE WHEN json_type(repo) = 'OBJECT' THEN repo ->> 'url' END AS repository_url_raw,
       coalesce(nullif(trim(author_name), ''), nullif(trim(j ->> '$.maintainers[0].name'), '')) AS publisher,
       coalesce(CAST((ver -> 'deprecated') AS VARCHAR) NOT IN ('""', 'false', '0', 'null', '{}', '[]'), false)
           OR coalesce(CAST((j -> 'deprecated') AS VARCHAR) NOT IN ('""', 'false', '0', 'null', '{}', '[]'), false)
           AS is_deprecated
FROM g
