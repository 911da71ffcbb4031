WITH monitored AS (SELECT 0 AS subject, * FROM ({{feed_features}}) WHERE whole),
sides AS ({{against_history}})
SELECT feature_name, reference_count, current_count, degrees_of_freedom, test_statistic AS chi2_statistic,
    p_value, drift_detected
FROM ({{drift_tests}})
