WITH measured AS (FROM ({{history_cells}}) WHERE NOT whole AND value IS NOT NULL),
limits AS (
    SELECT field_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
        greatest(q1 - 1.5 * (q3 - q1), min(low)) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM measured GROUP BY field_name
)
SELECT field_name AS feature_name, count(*) AS value_count, q1, q2, q3, low_fence, high_fence,
    min(value) FILTER (value >= low_fence) AS low_whisker, max(value) FILTER (value <= high_fence) AS high_whisker,
    count(*) FILTER (value NOT BETWEEN low_fence AND high_fence) AS outlier_count
FROM measured JOIN limits USING (field_name)
GROUP BY ALL
