WITH monitored AS (SELECT submitted_at::DATE AS subject, * FROM ({{feed_features}}) WHERE submitted_at IS NOT NULL),
sides AS ({{against_history}})
SELECT subject AS event_date, feature_name, test_name, current_count, test_statistic, p_value, drift_detected
FROM ({{drift_tests}})
