-- One row per (canonical repository, sha) with its author key and effective commit time.
SELECT DISTINCT
    lower(trim(repo_url)) AS repo_url,
    sha,
    lower(CASE WHEN trim(author_login) <> '' THEN 'user:' || author_login
               WHEN trim(author_email) <> '' THEN 'email:' || author_email
               WHEN trim(author_name) <> '' THEN 'name:' || trim(author_name) END) AS author_key,
    coalesce(authored_at, committed_at) AS commit_at
FROM commit_log
