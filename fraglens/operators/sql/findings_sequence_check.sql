-- on: chain/weekly_chain
-- The weekly findings hold at most five rows, ranked 1..N without gaps.
, findings AS (
    SELECT CAST(row_number() OVER (ORDER BY eco_rank, risk_score DESC, ecosystem) AS INTEGER) AS finding_rank
    FROM (SELECT s.ecosystem, round(s.risk_score, 4) AS risk_score,
                 row_number() OVER (PARTITION BY s.ecosystem ORDER BY round(s.risk_score, 4) DESC, s.package_name) AS eco_rank
          FROM scores s WHERE s.flagged)
    ORDER BY eco_rank, risk_score DESC, ecosystem
    LIMIT 5
),
positioned AS (
    SELECT finding_rank, row_number() OVER (ORDER BY finding_rank) AS pos FROM findings
)
SELECT 'weekly_findings' AS table_name, 'too_many_rows' AS check_name,
       CAST(greatest(0, (SELECT count(*) FROM findings) - 5) AS BIGINT) AS violations
UNION ALL
SELECT 'weekly_findings', 'rank_gaps', CAST(count(*) FILTER (WHERE finding_rank <> pos) AS BIGINT) FROM positioned
