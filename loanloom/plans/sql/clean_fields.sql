SELECT application_id, {{typed_feature_columns}}, target_bad
FROM ({{history_features}})
GROUP BY application_id, target_bad
