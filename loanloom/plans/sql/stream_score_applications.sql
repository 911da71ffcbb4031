SELECT event_date, branch_id, count(*) AS total_predictions, count(*) FILTER (prediction = 1) AS positive_predictions,
    avg(prob_class_1) AS avg_probability, min(prob_class_1) AS min_probability, max(prob_class_1) AS max_probability
FROM ({{score_applications}})
JOIN (SELECT DISTINCT application_id, coalesce(submitted_at, arrived_at)::DATE AS event_date FROM new_applications)
    USING (application_id)
GROUP BY ALL
