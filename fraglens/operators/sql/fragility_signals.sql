-- on: chain/weekly_chain
-- Seven signals and the weighted fragility score per staged package.
SELECT * FROM fragility
