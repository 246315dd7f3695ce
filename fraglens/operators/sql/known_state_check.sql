WITH listed AS (
    SELECT DISTINCT ecosystem, package_name, expected_state, expected_flagged
    FROM stored_packages WHERE snapshot_week = DATE '2026-04-13' AND expected_state IS NOT NULL
), scored AS (
    SELECT ecosystem, package_name, bool_or(flagged) AS flagged
    FROM stored_scores WHERE snapshot_week = DATE '2026-04-20' GROUP BY ALL
), present AS (
    SELECT ecosystem, package_name, max(exclusion_reason) AS exclusion_reason, true AS found
    FROM stored_packages WHERE snapshot_week = DATE '2026-04-20' GROUP BY ecosystem, package_name
)
SELECT ecosystem, package_name, expected_state, expected_flagged, coalesce(flagged, false) AS actual_flagged,
    exclusion_reason,
    expected_flagged IS NULL OR expected_flagged = coalesce(flagged, false) AS flag_agrees,
    found IS NOT NULL AND CASE expected_state
        WHEN 'flagged' THEN exclusion_reason IS NULL
        WHEN 'eligible_not_flagged' THEN exclusion_reason IS NULL
        WHEN 'excluded_unmappable' THEN exclusion_reason IS NOT DISTINCT FROM 'unmappable'
        WHEN 'excluded_archived' THEN exclusion_reason IS NOT DISTINCT FROM 'archived_deprecated'
        WHEN 'excluded_too_new' THEN exclusion_reason IS NOT DISTINCT FROM 'too_new'
        WHEN 'excluded_stub_types' THEN exclusion_reason IS NOT DISTINCT FROM 'stub_types'
        ELSE true END AS state_agrees
FROM listed LEFT JOIN scored USING (ecosystem, package_name) LEFT JOIN present USING (ecosystem, package_name)
