WITH cases AS (
    SELECT *, {'evaluation_id': evaluation_id, 'model_name': model_name, 'fold_no': fold_no} AS subject
    FROM holdout_scores WHERE fold_no > 0
),
folds AS (
    FROM ({{metrics_of_cases}}) UNPIVOT (score FOR metric_name IN (accuracy, weighted_f1, roc_auc, average_precision))
)
SELECT subject.evaluation_id, subject.model_name, metric_name, count(*)::INTEGER AS fold_count,
    avg(score) AS mean_score, if(stddev_pop(score) < 1e-9, 0, stddev_pop(score)) AS std_score
FROM folds
GROUP BY ALL
