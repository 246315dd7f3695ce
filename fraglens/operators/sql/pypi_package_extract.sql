-- One record per latest ok, parsable PyPI document.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
), docs AS (
    SELECT target AS package_name, CAST(payload AS JSON) AS j
    FROM latest
    WHERE source_name = 'pypi_registry' AND outcome = 'ok' AND payload IS NOT NULL AND regexp_matches(payload, '\S')
      AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
), u AS (
    SELECT package_name, j, json_extract(j, '$.info.project_urls') AS urls FROM docs
)
SELECT package_name,
       j ->> '$.info.version' AS latest_version,
       j ->> '$.info.home_page' AS homepage_url,
       coalesce(
           CASE WHEN lower(urls ->> 'Source') LIKE '%github.com%' THEN urls ->> 'Source' END,
           CASE WHEN lower(urls ->> 'Source Code') LIKE '%github.com%' THEN urls ->> 'Source Code' END,
           CASE WHEN lower(urls ->> 'Repository') LIKE '%github.com%' THEN urls ->> 'Repository' END,
           CASE WHEN lower(urls ->> 'Homepage') LIKE '%github.com%' THEN urls ->> 'Homepage' END,
           CASE WHEN lower(urls ->> 'Code') LIKE '%github.com%' THEN urls ->> 'Code' END,
           CASE WHEN lower(urls ->> 'GitHub') LIKE '%github.com%' THEN urls ->> 'GitHub' END,
           list_filter(list_transform(json_keys(urls), lambda k: json_extract_string(urls, '$."' || k || '"')),
                       lambda v: lower(v) LIKE '%github.com%')[1],
           CASE WHEN lower(j ->> '$.info.home_page') LIKE '%github.com%' THEN j ->> '$.info.home_page' END
       ) AS repository_url_raw,
       coalesce(nullif(trim(j ->> '$.info.author'), ''), nullif(trim(j ->> '$.info.maintainer'), '')) AS publisher,
       coalesce(list_bool_or(list_transform(CAST(json_extract(j, '$.info.classifiers') AS VARCHAR[]),
                                            lambda c: c LIKE '%Development Status :: 7%')), false) AS is_deprecated
FROM u
