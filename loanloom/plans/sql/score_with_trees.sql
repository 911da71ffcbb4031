WITH filled AS (
    SELECT application_id, field_name, coalesce(value, quantile_cont(value, 0.5) OVER (PARTITION BY field_name)) AS x
    FROM ({{feed_features}})
),
conditions AS (SELECT leaf_id, leaf_value, len(tests) AS needed, unnest(tests, recursive := true) FROM model_leaves),
reached AS (
    SELECT application_id, leaf_value
    FROM filled JOIN conditions USING (field_name) WHERE (x <= threshold) = at_most
    GROUP BY application_id, leaf_id, leaf_value, needed HAVING count(*) = needed
    UNION ALL
    SELECT DISTINCT application_id, (SELECT coalesce(sum(leaf_value), 0) FROM model_leaves WHERE len(tests) = 0) FROM filled
)
SELECT application_id, sum(leaf_value) AS log_odds, 1 / (1 + exp(-log_odds)) AS prob_class_1,
    (log_odds > 0)::INTEGER AS prediction
FROM reached
GROUP BY application_id
