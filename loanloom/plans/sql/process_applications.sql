WITH features AS ({{history_features}}),
spellings AS (
    SELECT application_id, target_bad, list(trim(coalesce(text, ''), E' \t\r\n') ORDER BY field_name) AS texts
    FROM features GROUP BY ALL
),
fill_source AS (
    SELECT application_id, target_bad, field_name, whole, number AS value
    FROM features WHERE application_id IN (SELECT min(application_id) FROM spellings GROUP BY texts, target_bad)
),
filled AS (
    SELECT application_id, target_bad, field_name, whole, coalesce(value, fill) AS x
    FROM fill_source LEFT JOIN ({{fill_values}}) USING (field_name) WHERE target_bad IS NOT NULL
),
scaled AS (
    SELECT *, if(whole, x, (x - mean) / if(deviation = 0, 1, deviation)) AS value
    FROM filled
    JOIN (SELECT field_name, avg(x) AS mean, stddev_pop(x) AS deviation FROM filled GROUP BY ALL) USING (field_name)
)
SELECT application_id, {{feature_columns}}, target_bad FROM scaled GROUP BY application_id, target_bad
