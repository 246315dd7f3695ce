-- on: chain/weekly_chain
-- Distinct canonical repository URLs of the staged registry.
SELECT DISTINCT repository_url AS repo_url FROM registry WHERE repository_url IS NOT NULL
