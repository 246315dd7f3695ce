-- on: chain/weekly_chain
-- Dimension of every staged package.
SELECT p.ecosystem, p.package_name, p.slug, p.snapshot_week, p.methodology_version, p.first_release_date,
       p.latest_release_date, p.publisher, p.homepage_url, p.repository_url, p.is_deprecated, p.is_archived, p.is_stub_types,
       p.mapping_points, p.mapping_bucket, p.is_eligible, p.exclusion_reason, p.is_reduced_confidence_age,
       p.age_months, p.stars, p.primary_language, p.owner_login
FROM packages p
