-- One row per readable summary, model and metric, with the metric's JSON number.
WITH listed AS (
    SELECT *, unnest(models) AS model_name, generate_subscripts(models, 1) AS place,
        unnest(json_extract(document, '$.model_metrics.*')) AS metrics
    FROM ({{readable_summaries}})
),
named AS (
    SELECT *, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc', 'average_precision', 'training_time']) AS metric_name
    FROM listed
)
SELECT summary_id, baseline_id, model_name, place, metric_name,
    CASE WHEN json_type(metrics, '$.' || metric_name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN json_extract(metrics, '$.' || metric_name)::DOUBLE END AS value
FROM named
