-- on: chain/weekly_chain
-- Per ecosystem: tracked, eligible, flagged and excluded counts.
SELECT p.ecosystem, DATE '2026-04-20' AS snapshot_week, '0.5.0' AS methodology_version,
       count(*) AS tracked, count(*) FILTER (WHERE p.is_eligible) AS eligible,
       coalesce(max(f.flagged), 0) AS flagged,
       count(*) FILTER (WHERE p.exclusion_reason = 'unmappable') AS excluded_unmappable,
       count(*) FILTER (WHERE p.exclusion_reason = 'archived_deprecated') AS excluded_archived,
       count(*) FILTER (WHERE p.exclusion_reason = 'too_new') AS excluded_too_new,
       count(*) FILTER (WHERE p.exclusion_reason = 'stub_types') AS excluded_stub_types
FROM packages p LEFT JOIN (SELECT ecosystem, count(*) FILTER (WHERE flagged) AS flagged FROM scores GROUP BY ecosystem) f USING (ecosystem)
GROUP BY p.ecosystem
