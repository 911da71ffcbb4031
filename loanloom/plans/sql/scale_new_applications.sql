WITH moments AS (
    SELECT field_name, avg(value) AS mean, stddev_pop(value) AS deviation FROM ({{history_cells}}) GROUP BY field_name
),
scaled AS (
    SELECT application_id, field_name, (value - mean) / if(deviation = 0, 1, deviation) AS score
    FROM ({{feed_features}}) LEFT JOIN moments USING (field_name)
)
SELECT application_id, max(score) FILTER (field_name = 'hoehe') AS hoehe,
    max(score) FILTER (field_name = 'laufzeit') AS laufzeit,
    max(score) FILTER (field_name = 'lebensalter') AS lebensalter
FROM scaled
GROUP BY application_id
