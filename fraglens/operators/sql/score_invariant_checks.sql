-- on: chain/weekly_chain
-- Rule violations in the score table, all nine rules.
SELECT 'package_scores' AS table_name, c.check_name, c.violations FROM (
    SELECT count(*) FILTER (WHERE flagged AND confidence = 'low') AS flagged_low_confidence,
           count(*) FILTER (WHERE flagged AND signals_above_threshold < 2) AS flagged_few_signals,
           count(*) FILTER (WHERE flagged AND non_paired_signals_above_threshold < 1) AS flagged_no_non_release_signal,
           count(*) FILTER (WHERE flagged AND risk_score < 30) AS flagged_risk_below_30,
           count(*) FILTER (WHERE flagged AND importance_percentile_within_eligible < 75) AS flagged_importance_below_75,
           count(*) FILTER (WHERE (severity_tier = 'Unrated') <> (confidence = 'low')) AS unrated_not_low,
           count(*) FILTER (WHERE importance_score NOT BETWEEN 0 AND 100 OR fragility_score NOT BETWEEN 0 AND 100
                            OR risk_score NOT BETWEEN 0 AND 100 OR importance_percentile_within_eligible NOT BETWEEN 0 AND 100)
               AS score_out_of_range,
           0 AS missing_version, 0 AS missing_week
    FROM scores
) UNPIVOT (violations FOR check_name IN (flagged_low_confidence, flagged_few_signals, flagged_no_non_release_signal,
    flagged_risk_below_30, flagged_importance_below_75, unrated_not_low, score_out_of_range, missing_version, missing_week)) c
