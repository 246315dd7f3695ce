-- First and latest release dates of each latest ok, parsable PyPI document from its release files.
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
), files AS (
    SELECT d.package_name, d.j ->> '$.info.version' AS info_version, k.version,
           TRY_CAST(coalesce(nullif(trim(f.value ->> 'upload_time_iso_8601'), ''), nullif(trim(f.value ->> 'upload_time'), ''))
                    AS TIMESTAMPTZ) AS ts
    FROM docs d,
         LATERAL (SELECT unnest(json_keys(d.j, '$.releases')) AS version) k,
         LATERAL (SELECT unnest(CAST(json_extract(d.j, '$.releases."' || k.version || '"') AS JSON[])) AS value) f
), per_version AS (
    SELECT package_name, version, info_version, min(ts) AS first_ts, max(ts) AS last_ts
    FROM files WHERE ts IS NOT NULL GROUP BY ALL
), agg AS (
    SELECT package_name,
           min(first_ts) AS first_ts,
           max(last_ts) FILTER (WHERE version = info_version) AS info_ts,
           max(first_ts) AS max_version_ts
    FROM per_version GROUP BY package_name
)
SELECT d.package_name,
       CAST(agg.first_ts AS DATE) AS first_release_date,
       CAST(coalesce(agg.info_ts, agg.max_version_ts) AS DATE) AS latest_release_date
FROM docs d LEFT JOIN agg USING (package_name)
