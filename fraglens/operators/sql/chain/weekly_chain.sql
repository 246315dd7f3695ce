-- The weekly job as one chain of CTEs over the landed tables (anchor T = 2026-04-20, live mode).
-- Queries built on it add one final SELECT.
WITH latest AS (
    SELECT *,
           CASE WHEN outcome IS DISTINCT FROM 'ok' OR payload IS NULL OR NOT regexp_matches(payload, '\S') THEN 'empty'
                WHEN (CASE WHEN json_valid(payload) THEN json_type(payload) END) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                ELSE 'parsed' END AS status
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, target ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM landed_payloads
    ) WHERE rn = 1
),
npm_docs AS (
    SELECT target AS raw_name, fetched_at, fetch_id, CAST(payload AS JSON) AS j
    FROM latest WHERE source_name = 'npm_registry' AND status = 'parsed'
),
npm_v AS (
    SELECT *, coalesce(nullif(j ->> '$."dist-tags".latest', ''), list_max(json_keys(j, '$.versions'))) AS latest_version
    FROM npm_docs
),
npm_e AS (
    SELECT *, json_extract(j, '$.versions."' || latest_version || '"') AS ver FROM npm_v
),
npm_f AS (
    SELECT *,
        CASE WHEN (ver -> 'repository') IS NOT NULL AND CAST((ver -> 'repository') AS VARCHAR) NOT IN ('""', '{}', '[]', 'null', 'false', '0')
             THEN (ver -> 'repository') ELSE (j -> 'repository') END AS repo,
        CASE WHEN (ver -> 'author') IS NOT NULL AND CAST((ver -> 'author') AS VARCHAR) NOT IN ('""', '{}', '[]', 'null', 'false', '0')
             THEN (ver -> 'author') ELSE (j -> 'author') END AS author,
        CASE WHEN nullif(trim(ver ->> 'homepage'), '') IS NOT NULL THEN ver ->> 'homepage' ELSE j ->> 'homepage' END AS homepage
    FROM npm_e
),
npm_pkg AS (
    SELECT raw_name, fetched_at, fetch_id, latest_version,
           CAST(TRY_CAST(j ->> '$.time.created' AS TIMESTAMPTZ) AS DATE) AS first_release_date,
           CAST(TRY_CAST(json_extract_string(j, '$.time."' || latest_version || '"') AS TIMESTAMPTZ) AS DATE) AS latest_release_date,
           CASE WHEN nullif(trim(homepage), '') IS NOT NULL THEN homepage END AS homepage_url,
           CASE WHEN json_type(repo) = 'OBJECT' THEN repo ->> 'url' END AS repository_url_raw,
           coalesce(nullif(trim(CASE WHEN json_type(author) = 'OBJECT' THEN author ->> 'name' ELSE author ->> '$' END), ''),
                    nullif(trim(j ->> '$.maintainers[0].name'), '')) AS publisher,
           coalesce(CAST((ver -> 'deprecated') AS VARCHAR) NOT IN ('""', 'false', '0', 'null', '{}', '[]'), false)
               OR coalesce(CAST((j -> 'deprecated') AS VARCHAR) NOT IN ('""', 'false', '0', 'null', '{}', '[]'), false)
               AS is_deprecated
    FROM npm_f
),
npm_dl AS (
    SELECT p.raw_name, CAST(coalesce(sum(d.downloads), 0) AS BIGINT) AS downloads_90d
    FROM npm_pkg p LEFT JOIN (
        SELECT package_name, day, max(downloads) AS downloads FROM daily_downloads
        WHERE day >= DATE '2026-04-20' - INTERVAL 90 DAY AND day < DATE '2026-04-20' GROUP BY ALL
    ) d ON d.package_name = p.raw_name
    GROUP BY p.raw_name
),
pypi_docs AS (
    SELECT target AS raw_name, fetched_at, fetch_id, CAST(payload AS JSON) AS j
    FROM latest WHERE source_name = 'pypi_registry' AND status = 'parsed'
),
pypi_files AS (
    SELECT d.raw_name, d.j ->> '$.info.version' AS info_version, k.version,
           TRY_CAST(coalesce(nullif(trim(f.value ->> 'upload_time_iso_8601'), ''), nullif(trim(f.value ->> 'upload_time'), ''))
                    AS TIMESTAMPTZ) AS ts
    FROM pypi_docs d,
         LATERAL (SELECT unnest(json_keys(d.j, '$.releases')) AS version) k,
         LATERAL (SELECT unnest(CAST(json_extract(d.j, '$.releases."' || k.version || '"') AS JSON[])) AS value) f
),
pypi_dates AS (
    SELECT raw_name, CAST(min(first_ts) AS DATE) AS first_release_date,
           CAST(coalesce(max(last_ts) FILTER (WHERE version = info_version), max(first_ts)) AS DATE) AS latest_release_date
    FROM (SELECT raw_name, version, info_version, min(ts) AS first_ts, max(ts) AS last_ts
          FROM pypi_files WHERE ts IS NOT NULL GROUP BY ALL)
    GROUP BY raw_name
),
pypi_pkg AS (
    SELECT raw_name, fetched_at, fetch_id, u.j ->> '$.info.version' AS latest_version,
           u.j ->> '$.info.home_page' AS homepage_url,
           coalesce(
               CASE WHEN lower(urls ->> 'Source') LIKE '%github.com%' THEN urls ->> 'Source' END,
               CASE WHEN lower(urls ->> 'Source Code') LIKE '%github.com%' THEN urls ->> 'Source Code' END,
               CASE WHEN lower(urls ->> 'Repository') LIKE '%github.com%' THEN urls ->> 'Repository' END,
               CASE WHEN lower(urls ->> 'Homepage') LIKE '%github.com%' THEN urls ->> 'Homepage' END,
               CASE WHEN lower(urls ->> 'Code') LIKE '%github.com%' THEN urls ->> 'Code' END,
               CASE WHEN lower(urls ->> 'GitHub') LIKE '%github.com%' THEN urls ->> 'GitHub' END,
               list_filter(list_transform(json_keys(urls), lambda k: json_extract_string(urls, '$."' || k || '"')),
                           lambda v: lower(v) LIKE '%github.com%')[1],
               CASE WHEN lower(u.j ->> '$.info.home_page') LIKE '%github.com%' THEN u.j ->> '$.info.home_page' END) AS repository_url_raw,
           coalesce(nullif(trim(u.j ->> '$.info.author'), ''), nullif(trim(u.j ->> '$.info.maintainer'), '')) AS publisher,
           coalesce(list_bool_or(list_transform(CAST(json_extract(u.j, '$.info.classifiers') AS VARCHAR[]),
                                                lambda c: c LIKE '%Development Status :: 7%')), false) AS is_deprecated
    FROM (SELECT *, json_extract(j, '$.info.project_urls') AS urls FROM pypi_docs) u
),
pypi_dl AS (
    SELECT target AS raw_name,
           CASE WHEN outcome = 'missing' THEN 0
                WHEN status = 'parsed' THEN 3 * TRY_CAST(json_extract_string(payload, '$.data.last_month') AS BIGINT) END
               AS downloads_90d
    FROM latest WHERE source_name = 'pypi_downloads'
),
stacked AS (
    SELECT 'npm' AS ecosystem, p.raw_name, p.fetched_at, p.fetch_id, p.latest_version, p.first_release_date,
           p.latest_release_date, p.homepage_url, p.repository_url_raw, p.is_deprecated, p.publisher, d.downloads_90d
    FROM npm_pkg p LEFT JOIN npm_dl d USING (raw_name)
    UNION ALL
    SELECT 'pypi', p.raw_name, p.fetched_at, p.fetch_id, p.latest_version, r.first_release_date, r.latest_release_date,
           p.homepage_url, p.repository_url_raw, p.is_deprecated, p.publisher, d.downloads_90d
    FROM pypi_pkg p LEFT JOIN pypi_dates r USING (raw_name) LEFT JOIN pypi_dl d USING (raw_name)
),
canon AS (
    SELECT *, lower(trim(repository_url_raw)) || '/' AS u FROM stacked
),
registry AS (
    SELECT ecosystem, package_name, latest_version, first_release_date, latest_release_date, homepage_url,
           repository_url, is_deprecated, false AS is_archived, publisher, downloads_90d, is_stub_types
    FROM (
        SELECT ecosystem,
               CASE WHEN ecosystem = 'pypi' THEN regexp_replace(lower(trim(raw_name)), '[-_.]+', '-', 'g')
                    ELSE lower(trim(raw_name)) END AS package_name,
               latest_version, first_release_date, latest_release_date,
               nullif(trim(homepage_url), '') AS homepage_url,
               CASE WHEN trim(repository_url_raw) <> ''
                         AND instr(u, 'github.com') > 0 AND substr(u, instr(u, 'github.com') + 10, 1) IN ('/', ':')
                 AND regexp_full_match(split_part(substr(u, instr(u, 'github.com') + 11), '/', 1), '[a-z0-9_.-]+')
                 AND regexp_full_match(regexp_replace(split_part(split_part(split_part(substr(u, instr(u, 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', ''), '[a-z0-9_.-]+')
                    THEN 'https://github.com/'
                         || split_part(substr(u, instr(u, 'github.com') + 11), '/', 1) || '/'
                         || regexp_replace(split_part(split_part(split_part(substr(u, instr(u, 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', '')
               END AS repository_url,
               coalesce(is_deprecated, false) AS is_deprecated, publisher, downloads_90d,
               CASE WHEN ecosystem = 'npm' THEN starts_with(raw_name, '@types/')
                    ELSE starts_with(raw_name, 'types-') OR ends_with(raw_name, '-stubs') END AS is_stub_types,
               row_number() OVER (PARTITION BY ecosystem,
                   CASE WHEN ecosystem = 'pypi' THEN regexp_replace(lower(trim(raw_name)), '[-_.]+', '-', 'g')
                        ELSE lower(trim(raw_name)) END
                   ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM canon
    ) WHERE rn = 1
),
repo_docs AS (
    SELECT lower(trim(target)) || '/' AS u, fetched_at, fetch_id, outcome, status, payload
    FROM latest WHERE source_name = 'github_repos'
),
repos AS (
    SELECT repo_url,
           coalesce(TRY_CAST(j ->> 'archived' AS BOOLEAN), false) AS is_archived,
           coalesce(TRY_CAST(j ->> 'disabled' AS BOOLEAN), false) AS is_disabled,
           coalesce(TRY_CAST(j ->> 'stargazers_count' AS BIGINT), 0) AS stars,
           j ->> 'language' AS primary_language,
           lower(coalesce(nullif(trim(j ->> '$.owner.login'), ''), split_part(repo_url, '/', 4))) AS owner_login,
           0 AS manifest_count
    FROM (
        SELECT *, CAST(payload AS JSON) AS j,
               row_number() OVER (PARTITION BY repo_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM (
            SELECT *, CASE WHEN instr(u, 'github.com') > 0 AND substr(u, instr(u, 'github.com') + 10, 1) IN ('/', ':')
                 AND regexp_full_match(split_part(substr(u, instr(u, 'github.com') + 11), '/', 1), '[a-z0-9_.-]+')
                 AND regexp_full_match(regexp_replace(split_part(split_part(split_part(substr(u, instr(u, 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', ''), '[a-z0-9_.-]+')
                           THEN 'https://github.com/'
                                || split_part(substr(u, instr(u, 'github.com') + 11), '/', 1) || '/'
                                || regexp_replace(split_part(split_part(split_part(substr(u, instr(u, 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', '')
                      END AS repo_url
            FROM repo_docs WHERE status = 'parsed'
        ) WHERE repo_url IS NOT NULL
    ) WHERE rn = 1
),
score_docs AS (
    SELECT *, CASE WHEN instr(u, 'github.com') > 0 AND substr(u, instr(u, 'github.com') + 10, 1) IN ('/', ':')
                 AND regexp_full_match(split_part(substr(u, instr(u, 'github.com') + 11), '/', 1), '[a-z0-9_.-]+')
                 AND regexp_full_match(regexp_replace(split_part(split_part(split_part(substr(u, instr(u, 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', ''), '[a-z0-9_.-]+')
                   THEN 'https://github.com/'
                        || split_part(substr(u, instr(u, 'github.com') + 11), '/', 1) || '/'
                        || regexp_replace(split_part(split_part(split_part(substr(u, instr(u, 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', '')
              END AS repo_url
    FROM (SELECT lower(trim(target)) || '/' AS u, fetched_at, fetch_id, outcome, status, payload
          FROM latest WHERE source_name = 'openssf_scorecard' AND (status = 'parsed' OR outcome = 'missing'))
),
score_one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                   FROM score_docs WHERE repo_url IS NOT NULL) WHERE rn = 1
),
scorecards AS (
    SELECT repo_url,
           CASE WHEN json_type(payload, '$.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                THEN CAST(json_extract(payload, '$.score') AS DOUBLE) END AS aggregate_score
    FROM score_one WHERE status = 'parsed'
    UNION ALL
    SELECT repo_url, NULL FROM score_one WHERE status <> 'parsed'
),
edges_latest AS (
    SELECT * FROM dependency_edges
    WHERE CAST(snapshot_at AS DATE) = (SELECT CAST(max(snapshot_at) AS DATE) FROM dependency_edges)
),
fresh AS (
    SELECT ecosystem, CAST(row_number() OVER (PARTITION BY ecosystem ORDER BY dependent_count DESC, name) AS INTEGER) AS position,
           name, dependent_count
    FROM (
        SELECT CASE WHEN system = 'NPM' THEN 'npm' ELSE 'pypi' END AS ecosystem, name, count(DISTINCT dependent_name) AS dependent_count
        FROM edges_latest WHERE system IN ('NPM', 'PYPI') AND minimum_depth = 1 AND name IS NOT NULL GROUP BY ALL
    )
    QUALIFY position <= 500
),
prev_docs AS (
    SELECT target AS ecosystem, CAST(payload AS JSON) AS j FROM latest
    WHERE source_name = 'universe_list' AND target IN ('npm', 'pypi') AND status = 'parsed'
),
prev_entries AS (
    SELECT ecosystem, e.pos, e.entry
    FROM prev_docs, LATERAL (
        SELECT generate_subscripts(CAST(json_extract(j, '$.packages') AS JSON[]), 1) AS pos,
               unnest(CAST(json_extract(j, '$.packages') AS JSON[])) AS entry
    ) e WHERE e.pos <= 500
),
previous AS (
    SELECT ecosystem, CAST(row_number() OVER (PARTITION BY ecosystem ORDER BY pos) AS INTEGER) AS position, name, dependent_count, pos
    FROM (
        SELECT ecosystem, pos,
               CASE WHEN json_type(entry) = 'OBJECT' THEN entry ->> 'name' WHEN json_type(entry) = 'VARCHAR' THEN entry ->> '$' END AS name,
               CASE WHEN json_type(entry) = 'OBJECT' AND json_type(entry, '$.dependent_count') IN ('BIGINT', 'UBIGINT')
                    THEN CAST(json_extract(entry, '$.dependent_count') AS BIGINT) END AS dependent_count
        FROM prev_entries
    ) WHERE name IS NOT NULL
),
overlap AS (
    SELECT e.ecosystem,
           CASE WHEN count(DISTINCT p.name) = 0 THEN 1.0
                ELSE count(DISTINCT p.name) FILTER (WHERE p.name IN (SELECT name FROM fresh f WHERE f.ecosystem = e.ecosystem))
                     / count(DISTINCT p.name) END AS overlap,
           count(DISTINCT p.name) AS previous_count
    FROM (VALUES ('npm'), ('pypi')) e(ecosystem) LEFT JOIN previous p USING (ecosystem)
    GROUP BY e.ecosystem
),
universe AS (
    SELECT f.ecosystem, f.position, f.name, f.dependent_count FROM fresh f JOIN overlap o USING (ecosystem)
    WHERE o.previous_count = 0 OR o.overlap >= 0.95
    UNION ALL
    SELECT p.ecosystem, p.position, p.name, p.dependent_count FROM previous p JOIN overlap o USING (ecosystem)
    WHERE NOT (o.previous_count = 0 OR o.overlap >= 0.95)
),
deps AS (
    SELECT u.ecosystem, u.package_name, u.dependent_count,
           nullif(lower(trim(r.repository_url)), '') AS source_repo_url, 0 AS transitive_vuln_count
    FROM (
        SELECT ecosystem,
               CASE WHEN ecosystem = 'pypi' THEN regexp_replace(lower(trim(name)), '[-_.]+', '-', 'g') ELSE lower(trim(name)) END
                   AS package_name,
               dependent_count,
               row_number() OVER (PARTITION BY ecosystem,
                   CASE WHEN ecosystem = 'pypi' THEN regexp_replace(lower(trim(name)), '[-_.]+', '-', 'g') ELSE lower(trim(name)) END
                   ORDER BY position) AS rn
        FROM universe
    ) u LEFT JOIN registry r USING (ecosystem, package_name)
    WHERE u.rn = 1
),
vulns AS (
    SELECT ecosystem, package_name, count(DISTINCT advisory_id) AS direct_vuln_count
    FROM (SELECT DISTINCT lower(trim(ecosystem)) AS ecosystem,
                 CASE WHEN lower(trim(ecosystem)) = 'pypi' THEN regexp_replace(lower(trim(package_name)), '[-_.]+', '-', 'g')
                      ELSE lower(trim(package_name)) END AS package_name,
                 advisory_id
          FROM package_advisories)
    GROUP BY ALL
),
ident AS (
    SELECT DISTINCT lower(trim(repo_url)) AS repo_url, sha,
           lower(CASE WHEN trim(author_login) <> '' THEN 'user:' || author_login
                      WHEN trim(author_email) <> '' THEN 'email:' || author_email
                      WHEN trim(author_name) <> '' THEN 'name:' || trim(author_name) END) AS author_key,
           coalesce(authored_at, committed_at) AS commit_at
    FROM commit_log
),
cwin AS (
    SELECT * FROM ident WHERE commit_at >= TIMESTAMP '2025-04-20 00:00:00' AND commit_at < TIMESTAMP '2026-04-20 00:00:00'
),
commits AS (
    SELECT t.repo_url, CAST(t.last_at AS DATE) AS last_commit_date,
           round(a.top / t.commits, 4) AS top_contributor_share_365d
    FROM (SELECT repo_url, count(*) AS commits, max(commit_at) AS last_at FROM cwin GROUP BY ALL) t
    LEFT JOIN (SELECT repo_url, max(n) AS top FROM (SELECT repo_url, author_key, count(*) AS n FROM cwin
               WHERE author_key IS NOT NULL GROUP BY ALL) GROUP BY ALL) a USING (repo_url)
),
contrib AS (
    SELECT repo_url, CASE WHEN n = 0 THEN NULL ELSE round(top / total, 4) END AS top_contributor_share_all_time
    FROM (SELECT lower(trim(repo_url)) AS repo_url,
                 count(*) FILTER (WHERE contributions > 0) AS n,
                 max(contributions) FILTER (WHERE contributions > 0) AS top,
                 sum(contributions) FILTER (WHERE contributions > 0) AS total
          FROM contributions GROUP BY 1)
),
releases AS (
    SELECT repo_url,
           count(*) FILTER (WHERE d >= DATE '2026-04-20' - INTERVAL 365 DAY) AS releases_last_365d,
           count(*) FILTER (WHERE d >= DATE '2026-04-20' - INTERVAL 730 DAY AND d < DATE '2026-04-20' - INTERVAL 365 DAY)
               AS releases_prior_365d
    FROM (SELECT lower(trim(repo_url)) AS repo_url,
                 CASE WHEN NOT coalesce(draft, false) AND CAST(coalesce(published_at, created_at) AS DATE) < DATE '2026-04-20'
                      THEN CAST(coalesce(published_at, created_at) AS DATE) END AS d
          FROM repo_releases)
    GROUP BY repo_url
),
elig_issues AS (
    SELECT repo_url, number, min(created_at) AS created_at, (min({'c': created_at, 'u': user_login})).u AS user_login
    FROM (SELECT lower(trim(repo_url)) AS repo_url, number, created_at, user_login FROM repo_issues
          WHERE created_at >= TIMESTAMP '2026-04-20 00:00:00' - INTERVAL 180 DAY AND created_at < TIMESTAMP '2026-04-20 00:00:00'
            AND NOT coalesce(is_pull_request, false) AND NOT coalesce(lower(user_type) = 'bot', false)
            AND NOT coalesce(lower(user_login) LIKE '%[bot]', false)
            AND NOT coalesce(upper(trim(author_association)) IN ('OWNER', 'MEMBER', 'COLLABORATOR'), false))
    GROUP BY repo_url, number
),
replies AS (
    SELECT i.repo_url, i.number, i.created_at, min(c.created_at) AS reply_at
    FROM elig_issues i LEFT JOIN (
        SELECT lower(trim(repo_url)) AS repo_url, number, user_login, created_at FROM issue_comments
        WHERE created_at < TIMESTAMP '2026-04-20 00:00:00' AND user_login IS NOT NULL
          AND upper(trim(author_association)) IN ('OWNER', 'MEMBER', 'COLLABORATOR')
          AND NOT coalesce(lower(user_type) = 'bot', false) AND NOT lower(user_login) LIKE '%[bot]'
    ) c ON c.repo_url = i.repo_url AND c.number = i.number AND i.user_login IS NOT NULL AND c.user_login <> i.user_login
    GROUP BY ALL
),
issues AS (
    SELECT r.repo_url, coalesce(a.n, 0) AS issues_opened_last_180d,
           CASE WHEN coalesce(a.n, 0) = 0 THEN 0.0 ELSE a.med END AS median_time_to_first_response_days
    FROM (SELECT DISTINCT lower(trim(repo_url)) AS repo_url FROM repo_issues) r
    LEFT JOIN (SELECT repo_url, count(*) AS n,
                      median(CASE WHEN reply_at IS NOT NULL THEN greatest(0.0, (epoch(reply_at) - epoch(created_at)) / 86400.0) END) AS med
               FROM replies GROUP BY repo_url) a USING (repo_url)
),
health AS (
    SELECT count(*) FILTER (WHERE u) AS unhealthy_sources,
           count(*) FILTER (WHERE u AND source_name IN ('npm_registry', 'pypi_registry', 'deps_dev', 'github_repos'))
               AS critical_unhealthy_sources
    FROM (
        SELECT source_name, status <> 'ok' OR failure_count > 0 OR coalesce(row_count = 0, true) AS u
        FROM (
            SELECT source_name,
                   CASE WHEN attempted = 0 OR row_count = 0 OR errors = attempted THEN 'failed'
                        WHEN usable / attempted < 0.90 OR errors / attempted > 1.0 - 0.90 OR truncated THEN 'degraded'
                        ELSE 'ok' END AS status,
                   CASE WHEN attempted = 0 OR row_count = 0 OR errors = attempted THEN 1
                        ELSE (CASE WHEN usable / attempted < 0.90 OR errors / attempted > 1.0 - 0.90 THEN 1 ELSE 0 END)
                             + (CASE WHEN truncated THEN 1 ELSE 0 END) END AS failure_count,
                   row_count
            FROM (SELECT source_name, count(*) AS attempted, count(*) FILTER (WHERE usable) AS usable,
                         count(*) FILTER (WHERE raised) AS errors, count(*) FILTER (WHERE emitted) AS row_count,
                         coalesce(bool_or(truncated), false) AS truncated
                  FROM ingest_outcomes GROUP BY source_name)
            UNION ALL
            SELECT e.s, 'failed', 1, 0
            FROM (VALUES ('npm_registry'), ('pypi_registry'), ('deps_dev'), ('github_repos'), ('github_commits'),
                         ('github_releases'), ('github_issues'), ('github_contributors'), ('osv'), ('openssf_scorecard')) e(s)
            WHERE e.s NOT IN (SELECT source_name FROM ingest_outcomes)
        )
    )
),
mapping_base AS (
    SELECT r.ecosystem, r.package_name, r.repository_url AS u,
           CASE WHEN r.repository_url IS NOT NULL AND rp.repo_url IS NOT NULL THEN 40 ELSE 0 END AS p1,
           CASE WHEN r.repository_url IS NOT NULL AND starts_with(r.homepage_url, r.repository_url) THEN 10 ELSE 0 END AS p2,
           CASE WHEN r.repository_url IS NOT NULL AND rp.manifest_count > 0 THEN 30 ELSE 0 END AS p3,
           CASE WHEN r.repository_url IS NOT NULL AND d.source_repo_url = r.repository_url THEN 20 ELSE 0 END AS p4,
           CASE WHEN r.repository_url IS NOT NULL AND s.repo_url IS NOT NULL THEN 10 ELSE 0 END AS p5,
           CASE WHEN r.repository_url IS NOT NULL AND rp.owner_login IS NOT NULL AND r.publisher IS NOT NULL
                     AND (contains(lower(rp.owner_login), lower(r.publisher)) OR contains(lower(r.publisher), lower(rp.owner_login)))
                THEN 10 ELSE 0 END AS p6,
           coalesce(rp.manifest_count >= 5, false) AS is_monorepo
    FROM registry r
    LEFT JOIN repos rp ON rp.repo_url = r.repository_url
    LEFT JOIN deps d USING (ecosystem, package_name)
    LEFT JOIN (SELECT DISTINCT repo_url FROM scorecards) s ON s.repo_url = r.repository_url
),
mapping AS (
    SELECT *, CASE WHEN eff >= 70 THEN 'high' WHEN eff >= 40 THEN 'medium' ELSE 'low' END AS mapping_bucket
    FROM (SELECT *, p1 + p2 + p3 + p4 + p5 + p6 AS mapping_points,
                 CASE WHEN is_monorepo AND p1 + p2 + p3 + p4 + p5 + p6 >= 70 THEN 69 ELSE p1 + p2 + p3 + p4 + p5 + p6 END AS eff
          FROM mapping_base)
),
eligibility AS (
    SELECT ecosystem, package_name, age_months, reason AS exclusion_reason, reason IS NULL AS is_eligible,
           coalesce(age_months >= 12 AND age_months < 24, false) AS is_reduced_confidence_age
    FROM (
        SELECT r.ecosystem, r.package_name, date_diff('day', r.first_release_date, DATE '2026-04-20') / 30.4375 AS age_months,
               CASE WHEN r.is_stub_types THEN 'stub_types'
                    WHEN date_diff('day', r.first_release_date, DATE '2026-04-20') / 30.4375 < 12 THEN 'too_new'
                    WHEN r.is_deprecated OR r.is_archived OR coalesce(rp.is_archived OR rp.is_disabled, false) THEN 'archived_deprecated'
                    WHEN coalesce(m.mapping_bucket, 'low') = 'low' THEN 'unmappable' END AS reason
        FROM registry r LEFT JOIN mapping m USING (ecosystem, package_name)
        LEFT JOIN repos rp ON rp.repo_url = r.repository_url
    )
),
inputs AS (
    SELECT r.ecosystem, r.package_name, r.downloads_90d, d.dependent_count,
           coalesce(d.transitive_vuln_count, 0) + coalesce(v.direct_vuln_count, 0) AS security_exposure_count,
           CASE WHEN r.downloads_90d IS NOT NULL THEN ln(1.0 + greatest(CAST(r.downloads_90d AS DOUBLE), 0.0)) END AS log_download_volume,
           CASE WHEN d.dependent_count IS NOT NULL THEN ln(1.0 + greatest(CAST(d.dependent_count AS DOUBLE), 0.0)) END AS log_dependency_reach,
           ln(1.0 + greatest(CAST(coalesce(d.transitive_vuln_count, 0) + coalesce(v.direct_vuln_count, 0) AS DOUBLE), 0.0))
               AS log_security_exposure
    FROM registry r LEFT JOIN deps d USING (ecosystem, package_name) LEFT JOIN vulns v USING (ecosystem, package_name)
),
elig_inputs AS (
    SELECT i.* FROM inputs i JOIN eligibility e USING (ecosystem, package_name) WHERE e.is_eligible
),
percentiles AS (
    SELECT ecosystem, package_name,
           CASE WHEN log_dependency_reach IS NULL THEN NULL
                WHEN count(log_dependency_reach) OVER (PARTITION BY ecosystem) = 1 THEN 0.0
                ELSE (rank() OVER (PARTITION BY ecosystem, log_dependency_reach IS NULL ORDER BY log_dependency_reach) - 1)
                     / (count(log_dependency_reach) OVER (PARTITION BY ecosystem) - 1) * 100.0 END AS reach_percentile,
           CASE WHEN log_download_volume IS NULL THEN NULL
                WHEN count(log_download_volume) OVER (PARTITION BY ecosystem) = 1 THEN 0.0
                ELSE (rank() OVER (PARTITION BY ecosystem, log_download_volume IS NULL ORDER BY log_download_volume) - 1)
                     / (count(log_download_volume) OVER (PARTITION BY ecosystem) - 1) * 100.0 END AS downloads_percentile,
           CASE WHEN log_security_exposure IS NULL THEN NULL
                WHEN count(log_security_exposure) OVER (PARTITION BY ecosystem) = 1 THEN 0.0
                ELSE (rank() OVER (PARTITION BY ecosystem, log_security_exposure IS NULL ORDER BY log_security_exposure) - 1)
                     / (count(log_security_exposure) OVER (PARTITION BY ecosystem) - 1) * 100.0 END AS exposure_percentile
    FROM elig_inputs
),
importance_raw AS (
    SELECT *,
           CASE WHEN (CASE WHEN reach_percentile IS NOT NULL THEN 0.6 ELSE 0.0 END)
                     + (CASE WHEN downloads_percentile IS NOT NULL THEN 0.25 ELSE 0.0 END)
                     + (CASE WHEN exposure_percentile IS NOT NULL THEN 0.15 ELSE 0.0 END) > 0
                THEN (coalesce(0.6 * reach_percentile, 0.0) + coalesce(0.25 * downloads_percentile, 0.0)
                      + coalesce(0.15 * exposure_percentile, 0.0))
                     / ((CASE WHEN reach_percentile IS NOT NULL THEN 0.6 ELSE 0.0 END)
                        + (CASE WHEN downloads_percentile IS NOT NULL THEN 0.25 ELSE 0.0 END)
                        + (CASE WHEN exposure_percentile IS NOT NULL THEN 0.15 ELSE 0.0 END))
                ELSE 0.0 END AS importance_score
    FROM percentiles
),
importance AS (
    SELECT *,
           CASE WHEN count(*) OVER (PARTITION BY ecosystem) = 1 THEN 0.0
                ELSE (rank() OVER (PARTITION BY ecosystem ORDER BY importance_score) - 1)
                     / (count(*) OVER (PARTITION BY ecosystem) - 1) * 100.0 END AS importance_percentile_within_eligible
    FROM importance_raw
),
frag_in AS (
    SELECT r.ecosystem, r.package_name,
           date_diff('day', r.latest_release_date, DATE '2026-04-20') AS days_release,
           date_diff('day', c.last_commit_date, DATE '2026-04-20') AS days_commit,
           coalesce(rl.releases_last_365d, 0) AS rel_last, rl.releases_prior_365d AS rel_prior,
           coalesce(i.issues_opened_last_180d, 0) AS n_issues,
           CASE WHEN t.repo_url IS NOT NULL AND i.repo_url IS NULL THEN 0.0 ELSE i.median_time_to_first_response_days END AS med2,
           k.top_contributor_share_all_time AS share_all, c.top_contributor_share_365d AS share_recent,
           s.aggregate_score
    FROM registry r
    LEFT JOIN (SELECT DISTINCT repository_url AS repo_url FROM registry WHERE repository_url IS NOT NULL) t
        ON t.repo_url = r.repository_url
    LEFT JOIN commits c ON c.repo_url = t.repo_url
    LEFT JOIN contrib k ON k.repo_url = t.repo_url
    LEFT JOIN releases rl ON rl.repo_url = t.repo_url
    LEFT JOIN issues i ON i.repo_url = t.repo_url
    LEFT JOIN scorecards s ON s.repo_url = r.repository_url
),
fragility AS (
    SELECT ecosystem, package_name, release_recency, commit_recency, release_cadence_decay, issue_responsiveness,
           all_time_contribution_concentration, recent_commit_concentration_365d, openssf_scorecard,
           0.25 * release_recency + 0.2 * commit_recency + 0.15 * release_cadence_decay + 0.15 * issue_responsiveness
           + 0.08 * all_time_contribution_concentration + 0.07 * recent_commit_concentration_365d + 0.1 * openssf_scorecard
               AS fragility_score
    FROM (
        SELECT ecosystem, package_name,
               CASE WHEN days_release IS NULL OR days_release <= 90 THEN 0.0 WHEN days_release >= 540 THEN 100.0
                    ELSE (days_release - 90.0) / 450.0 * 100.0 END AS release_recency,
               CASE WHEN days_commit IS NULL OR days_commit <= 30 THEN 0.0 WHEN days_commit >= 365 THEN 100.0
                    ELSE (days_commit - 30.0) / 335.0 * 100.0 END AS commit_recency,
               CASE WHEN rel_prior IS NULL OR rel_prior < 2 OR rel_last >= rel_prior THEN 0.0
                    ELSE 100.0 * (1.0 - rel_last / rel_prior) END AS release_cadence_decay,
               CASE WHEN n_issues < 5 THEN 0.0
                    WHEN med2 IS NULL OR med2 <= 7 THEN 0.0 WHEN med2 >= 90 THEN 100.0
                    ELSE (med2 - 7.0) / 83.0 * 100.0 END AS issue_responsiveness,
               CASE WHEN share_all IS NULL OR share_all <= 0.3 THEN 0.0 WHEN share_all >= 0.9 THEN 100.0
                    ELSE (share_all - 0.3) / (0.9 - 0.3) * 100.0 END AS all_time_contribution_concentration,
               CASE WHEN share_recent IS NULL OR share_recent <= 0.3 THEN 0.0 WHEN share_recent >= 0.9 THEN 100.0
                    ELSE (share_recent - 0.3) / (0.9 - 0.3) * 100.0 END AS recent_commit_concentration_365d,
               CASE WHEN aggregate_score IS NULL THEN 0.0 ELSE least(100.0, greatest(0.0, 100.0 - 10.0 * aggregate_score)) END
                   AS openssf_scorecard
        FROM frag_in
    )
),
tiers AS (
    SELECT *,
           CASE WHEN confidence = 'low' THEN 'Unrated' WHEN risk_score < 15 THEN 'Stable' WHEN risk_score < 25 THEN 'Watch'
                WHEN risk_score < 30 THEN 'Elevated' WHEN risk_score < 50 THEN 'High' ELSE 'Critical' END AS severity_tier
    FROM (
        SELECT e.ecosystem, e.package_name, i.importance_score, i.importance_percentile_within_eligible, f.fragility_score,
               i.importance_score * f.fragility_score / 100.0 AS risk_score,
               CASE WHEN h.critical_unhealthy_sources > 0 OR h.unhealthy_sources > 1 THEN 'low'
                    WHEN m.mapping_bucket = 'high' AND NOT e.is_reduced_confidence_age AND h.unhealthy_sources = 0 THEN 'high'
                    WHEN m.mapping_bucket IN ('high', 'medium') THEN 'medium' ELSE 'low' END AS confidence,
               CAST((f.release_recency >= 40)::INT + (f.commit_recency >= 40)::INT + (f.release_cadence_decay >= 40)::INT
                    + (f.issue_responsiveness >= 40)::INT + (f.all_time_contribution_concentration >= 40)::INT
                    + (f.recent_commit_concentration_365d >= 40)::INT + (f.openssf_scorecard >= 40)::INT AS INTEGER)
                   AS signals_above_threshold,
               CAST((f.commit_recency >= 40)::INT + (f.release_cadence_decay >= 40)::INT
                    + (f.issue_responsiveness >= 40)::INT + (f.all_time_contribution_concentration >= 40)::INT
                    + (f.recent_commit_concentration_365d >= 40)::INT + (f.openssf_scorecard >= 40)::INT AS INTEGER)
                   AS non_paired_signals_above_threshold
        FROM eligibility e
        JOIN importance i USING (ecosystem, package_name)
        JOIN fragility f USING (ecosystem, package_name)
        LEFT JOIN mapping m USING (ecosystem, package_name)
        CROSS JOIN health h
        WHERE e.is_eligible
    )
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ecosystem ORDER BY
               CASE severity_tier WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Elevated' THEN 2 WHEN 'Watch' THEN 3
                                  WHEN 'Stable' THEN 4 ELSE 5 END,
               risk_score DESC, importance_score DESC, package_name) AS INTEGER) AS importance_rank_within_ecosystem
    FROM tiers
),
flags AS (
    SELECT r.ecosystem, r.package_name,
           CASE WHEN NOT coalesce(e.is_eligible, false) THEN 'not_eligible'
                WHEN NOT coalesce(t.risk_score >= 30, false) THEN 'risk_below_min'
                WHEN NOT coalesce(t.severity_tier IN ('High', 'Critical'), false) THEN 'tier_not_allowed'
                WHEN NOT coalesce(t.confidence IN ('medium', 'high'), false) THEN 'confidence_too_low'
                WHEN NOT coalesce(t.signals_above_threshold >= 2 AND t.non_paired_signals_above_threshold >= 1, false)
                    THEN 'insufficient_fragility_signals'
                WHEN NOT coalesce(t.importance_percentile_within_eligible >= 75, false) THEN 'importance_below_gate'
           END AS flag_reason
    FROM registry r LEFT JOIN eligibility e USING (ecosystem, package_name) LEFT JOIN tiers t USING (ecosystem, package_name)
),
repo_closed AS (
    SELECT repo_url, is_archived OR is_disabled AS closed, stars, primary_language, owner_login FROM repos
),
packages AS (
    SELECT r.ecosystem, r.package_name,
           r.ecosystem || '-' || replace(replace(regexp_replace(r.package_name, '^@', ''), '/', '__'), ' ', '-') AS slug,
           DATE '2026-04-20' AS snapshot_week, '0.5.0' AS methodology_version,
           r.first_release_date, r.latest_release_date, r.publisher, r.homepage_url, r.repository_url, r.is_deprecated,
           r.is_archived OR coalesce(rc.closed, false) AS is_archived, r.is_stub_types,
           coalesce(m.mapping_points, 0) AS mapping_points, coalesce(m.mapping_bucket, 'low') AS mapping_bucket,
           e.is_eligible, e.exclusion_reason, e.is_reduced_confidence_age, e.age_months,
           rc.stars, rc.primary_language, rc.owner_login
    FROM registry r
    LEFT JOIN mapping m USING (ecosystem, package_name)
    LEFT JOIN eligibility e USING (ecosystem, package_name)
    LEFT JOIN repo_closed rc ON rc.repo_url = r.repository_url
),
signals_long AS (
    SELECT ecosystem, package_name, s.signal_name, s.ord, s.v
    FROM fragility, LATERAL (VALUES
        ('release_recency', 0, release_recency), ('commit_recency', 1, commit_recency),
        ('release_cadence_decay', 2, release_cadence_decay), ('issue_responsiveness', 3, issue_responsiveness),
        ('all_time_contribution_concentration', 4, all_time_contribution_concentration),
        ('recent_commit_concentration_365d', 5, recent_commit_concentration_365d),
        ('openssf_scorecard', 6, openssf_scorecard)) s(signal_name, ord, v)
),
primary_findings AS (
    SELECT ecosystem, package_name, signal_name, v AS contribution
    FROM (SELECT *, row_number() OVER (PARTITION BY ecosystem, package_name ORDER BY v DESC, ord) AS rn FROM signals_long)
    WHERE rn = 1
),
scores AS (
    SELECT r.*, f.flag_reason IS NULL AS flagged FROM ranked r JOIN flags f USING (ecosystem, package_name)
)
