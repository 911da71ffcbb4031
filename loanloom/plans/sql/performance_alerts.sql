WITH scored_cells AS (
    SELECT {'id': application_id, 'label': target_bad, 'week_start': NULL::DATE} AS row_key, field_name, value
    FROM ({{history_features}})
    UNION ALL
    SELECT {'id': application_id, 'label': target_bad, 'week_start': date_trunc('week', submitted_at)::DATE}, field_name, value
    FROM ({{feed_features}}) JOIN ({{merge_outcomes}}) USING (application_id, submitted_at)
),
cases AS (
    SELECT {'model_name': model_name, 'week_start': row_key.week_start} AS subject, row_key.label AS target_bad,
        (z > 0)::INTEGER AS prediction, 1 / (1 + exp(-z)) AS prob_class_1
    FROM ({{linear_log_odds}}) WHERE model_name IN ('best_model', 'previous_model')
),
quality AS (
    SELECT subject.model_name, subject.week_start, metric_name, score
    FROM ({{metrics_of_cases}}) UNPIVOT (score FOR metric_name IN (
        accuracy, weighted_precision, weighted_recall, weighted_f1, roc_auc, average_precision
    ))
)
SELECT model_name, weekly.week_start, metric_name, past.score AS reference_value, weekly.score AS current_value,
    current_value - reference_value AS difference,
    if(reference_value = 0, 0, 100 * difference / reference_value) AS change_pct,
    CASE WHEN metric_name NOT IN ('accuracy', 'weighted_f1', 'roc_auc') OR abs(change_pct) <= 5 THEN 'none'
        WHEN abs(change_pct) <= 10 THEN 'medium' ELSE 'high' END AS severity
FROM quality AS weekly JOIN quality AS past USING (model_name, metric_name)
WHERE weekly.week_start IS NOT NULL AND past.week_start IS NULL
