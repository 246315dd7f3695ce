-- Type-stub flag of every latest registry target, on the raw name.
SELECT DISTINCT CASE WHEN source_name = 'npm_registry' THEN 'npm' ELSE 'pypi' END AS ecosystem,
       target AS raw_name,
       CASE WHEN source_name = 'npm_registry' THEN starts_with(target, '@types/')
            ELSE starts_with(target, 'types-') OR ends_with(target, '-stubs') END AS is_stub_types
FROM landed_payloads
WHERE source_name IN ('npm_registry', 'pypi_registry')
