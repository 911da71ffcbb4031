SELECT evaluation_id, model_name, count(*) AS total_predictions,
    count(*) FILTER (prediction = 1) AS positive_predictions, count(*) FILTER (prediction = 0) AS negative_predictions,
    avg(prediction) AS positive_rate,
    avg(chance) AS avg_probability, min(chance) AS min_probability, max(chance) AS max_probability
FROM (SELECT *, if(isfinite(prob_class_1) AND prob_class_1 BETWEEN 0 AND 1, prob_class_1, NULL) AS chance FROM holdout_scores)
WHERE prediction IN (0, 1)
GROUP BY ALL
