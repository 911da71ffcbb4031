WITH published AS ({{summary_values}}),
winners AS (
    SELECT summary_id, first(model_name ORDER BY value DESC, place) AS best_model
    FROM published WHERE metric_name = 'roc_auc' AND value > 0 GROUP BY summary_id
),
shapes AS (
    SELECT summary_id, json_extract_string(document, '$.data_info.output_shape[0]') || 'x'
        || json_extract_string(document, '$.data_info.output_shape[1]') AS data_shape
    FROM ({{readable_summaries}})
)
SELECT summary_id, model_name, metric_name, coalesce(value, 0) AS metric_value,
    model_name IS NOT DISTINCT FROM best_model AS is_best_model, data_shape
FROM published JOIN shapes USING (summary_id) LEFT JOIN winners USING (summary_id)
