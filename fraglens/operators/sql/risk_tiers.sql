-- on: chain/weekly_chain
-- Risk, confidence, tier and signal counts per eligible package.
SELECT ecosystem, package_name, risk_score, confidence, severity_tier, signals_above_threshold, non_paired_signals_above_threshold FROM tiers
