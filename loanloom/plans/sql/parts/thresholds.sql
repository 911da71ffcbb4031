-- Per model and distinct score, the cases at or above it.
SELECT DISTINCT evaluation_id, model_name, dense_rank() OVER downwards AS point_no, prob_class_1 AS threshold,
    count(*) FILTER (target_bad = 1) OVER downwards AS bad, count(*) FILTER (target_bad = 0) OVER downwards AS good,
    count(*) FILTER (target_bad = 1) OVER model AS all_bad, count(*) FILTER (target_bad = 0) OVER model AS all_good
FROM ({{test_cases}}) WHERE isfinite(prob_class_1) AND prob_class_1 BETWEEN 0 AND 1
WINDOW model AS (PARTITION BY subject), downwards AS (PARTITION BY subject ORDER BY prob_class_1 DESC)
