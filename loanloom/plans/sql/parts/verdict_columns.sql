-- Aggregates that sum up one subject's drift tests.
count(feature_name)::INTEGER AS tested_features,
count(*) FILTER (tests.drift_detected)::INTEGER AS drifted_features,
coalesce(string_agg(feature_name, ',' ORDER BY feature_name) FILTER (tests.drift_detected), '') AS drifted_names,
drifted_features / 20 AS drift_ratio,
drifted_features > 4 AS drift_detected,
CASE WHEN drifted_features > 10 THEN 'high' WHEN drifted_features > 4 THEN 'medium'
    WHEN drifted_features > 0 THEN 'low' ELSE 'none' END AS severity
