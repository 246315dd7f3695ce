-- on: chain/weekly_chain
-- Both registries stacked under (ecosystem, normalised name).
SELECT * FROM registry
