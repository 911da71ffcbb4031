SELECT date_trunc('week', submitted_at)::DATE AS week_start, count(*) AS scored_rows,
    count(*) FILTER (target_bad = 1 AND prediction = 1) AS true_positives,
    count(*) FILTER (target_bad = 0 AND prediction = 1) AS false_positives,
    count(*) FILTER (target_bad = 0 AND prediction = 0) AS true_negatives,
    count(*) FILTER (target_bad = 1 AND prediction = 0) AS false_negatives,
    avg((target_bad = prediction)::INTEGER) AS accuracy
FROM ({{merge_outcomes}}) JOIN ({{score_applications}}) USING (application_id)
WHERE submitted_at IS NOT NULL
GROUP BY ALL
