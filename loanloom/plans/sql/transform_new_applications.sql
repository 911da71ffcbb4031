WITH wide_table AS ({{build_training_table}}),
learned AS ({{cells_of_table}}),
fill_source AS (FROM learned),
applied AS (
    SELECT application_id, NULL::INTEGER AS target_bad, field_name, whole, coalesce(value, fill) AS value
    FROM ({{feed_features}}) LEFT JOIN ({{fill_values}}) USING (field_name)
),
selected AS (
    SELECT feature_name, row_number() OVER (ORDER BY feature_name) AS place FROM ({{rank_features_f}}) WHERE is_selected
)
SELECT application_id, {{numbered_feature_columns}}
FROM ({{candidates}}) JOIN selected USING (feature_name)
GROUP BY application_id
