-- on: chain/weekly_chain
-- Each distinct raw repository reference of the registry documents with its canonical GitHub URL (or NULL).
, raw AS (
    SELECT DISTINCT repository_url_raw AS raw_url, lower(trim(repository_url_raw)) || '/' AS u
    FROM stacked WHERE repository_url_raw IS NOT NULL
)
SELECT raw_url,
       CASE WHEN trim(raw_url) <> ''
                 AND instr(u, 'github.com') > 0 AND substr(u, instr(u, 'github.com') + 10, 1) IN ('/', ':')
                 AND regexp_full_match(split_part(substr(u, instr(u, 'github.com') + 11), '/', 1), '[a-z0-9_.-]+')
                 AND regexp_full_match(regexp_replace(split_part(split_part(split_part(substr(u, instr(u, 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', ''), '[a-z0-9_.-]+')
            THEN 'https://github.com/'
                 || split_part(substr(u, instr(u, 'github.com') + 11), '/', 1) || '/'
                 || regexp_replace(split_part(split_part(split_part(substr(u, instr(u, 'github.com') + 11), '/', 2), '?', 1), '#', 1), '(\.git)+$', '')
       END AS repo_url
FROM raw
