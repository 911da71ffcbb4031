WITH monitored AS (SELECT 0 AS subject, * FROM ({{feed_features}}) WHERE NOT whole),
sides AS ({{against_history}})
SELECT feature_name, reference_count, current_count, test_statistic AS ks_statistic, p_value, drift_detected
FROM ({{drift_tests}})
