-- on: chain/weekly_chain
-- Slug and registry page per staged package.
SELECT ecosystem, package_name,
       ecosystem || '-' || replace(replace(regexp_replace(package_name, '^@', ''), '/', '__'), ' ', '-') AS slug,
       CASE WHEN ecosystem = 'npm' THEN 'https://www.npmjs.com/package/' || package_name
            ELSE 'https://pypi.org/project/' || package_name || '/' END AS registry_url
FROM registry
