WITH wide_table AS ({{build_training_table}}),
learned AS ({{cells_of_table}}),
applied AS (FROM learned),
deviations AS (
    SELECT *, avg(value) OVER (PARTITION BY feature_name) AS mean, avg(value) OVER class AS class_mean,
        min(value) OVER class < max(value) OVER class AS varies
    FROM ({{candidates}}) WINDOW class AS (PARTITION BY feature_name, target_bad)
),
scores AS (
    SELECT feature_name, CASE WHEN bool_or(varies) AND count(DISTINCT target_bad) = 2
        THEN sum((class_mean - mean) ^ 2) / (sum((value - class_mean) ^ 2) / (count(*) - 2)) END AS f_score
    FROM deviations GROUP BY feature_name
)
SELECT *, row_number() OVER (ORDER BY round(f_score, 6) DESC NULLS LAST, feature_name)::INTEGER AS rank_no,
    rank_no <= 15 AS is_selected
FROM scores
