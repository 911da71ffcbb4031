-- The applications between the amount's fences, with their gaps filled.
WITH features AS ({{history_features}}),
amounts AS (
    SELECT application_id, value, quantile_cont(value, 0.25) OVER () AS q1, quantile_cont(value, 0.75) OVER () AS q3
    FROM features WHERE field_name = 'hoehe'
),
fill_source AS (
    FROM features WHERE application_id IN (
        SELECT application_id FROM amounts
        WHERE q1 IS NULL OR value BETWEEN greatest(250, q1 - 1.5 * (q3 - q1)) AND q3 + 1.5 * (q3 - q1)
    )
),
filled AS (
    SELECT application_id, target_bad, field_name, coalesce(value, fill) AS value
    FROM fill_source LEFT JOIN ({{fill_values}}) USING (field_name)
)
SELECT application_id, {{typed_feature_columns}}, target_bad FROM filled GROUP BY application_id, target_bad
