-- on: chain/weekly_chain
-- The strongest signal per staged package; ties go to the earlier signal.
SELECT * FROM primary_findings
