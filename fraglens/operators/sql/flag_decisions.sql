-- on: chain/weekly_chain
-- Flag and first failing gate per staged package.
SELECT ecosystem, package_name, flag_reason IS NULL AS flagged, flag_reason FROM flags
