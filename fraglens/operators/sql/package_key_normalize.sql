-- Advisory links with trimmed lower-case keys; PyPI separator runs become '-'.
SELECT lower(trim(ecosystem)) AS ecosystem,
       CASE WHEN lower(trim(ecosystem)) = 'pypi'
            THEN regexp_replace(lower(trim(package_name)), '[-_.]+', '-', 'g')
            ELSE lower(trim(package_name)) END AS package_name,
       advisory_id
FROM package_advisories
