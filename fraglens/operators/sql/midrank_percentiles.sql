-- on: chain/weekly_chain
-- Mean-rank percentile of downloads among eligible packages: values <= 0 tie at 0, a lone package scores 100.
, x AS (
    SELECT r.ecosystem, r.package_name,
           CASE WHEN r.downloads_90d IS NULL THEN NULL WHEN r.downloads_90d <= 0 THEN 0.0
                ELSE ln(1.0 + CAST(r.downloads_90d AS DOUBLE)) END AS x
    FROM registry r JOIN eligibility e USING (ecosystem, package_name) WHERE e.is_eligible
),
counted AS (
    SELECT a.ecosystem, a.package_name, a.x,
           (SELECT count(*) FROM x b WHERE b.ecosystem = a.ecosystem AND b.x < a.x) AS below,
           (SELECT count(*) FROM x b WHERE b.ecosystem = a.ecosystem AND b.x = a.x) AS ties,
           (SELECT count(*) FROM x b WHERE b.ecosystem = a.ecosystem AND b.x IS NOT NULL) AS n
    FROM x a
)
SELECT ecosystem, package_name,
       CASE WHEN x IS NULL THEN NULL WHEN n = 1 THEN 100.0
            ELSE round((below + (ties - 1) / 2.0) / (n - 1) * 100.0, 4) END AS downloads_midrank_percentile
FROM counted
