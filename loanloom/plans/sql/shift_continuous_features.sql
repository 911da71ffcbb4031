WITH measured AS (
    SELECT *, avg(value) OVER feature AS mean, coalesce(stddev_samp(value) OVER feature, 0) AS deviation
    FROM ({{history_cells}}) WHERE NOT whole WINDOW feature AS (PARTITION BY field_name)
),
altered AS (
    SELECT 'mean_shift' AS scenario, application_id, field_name, value + 0.2 * deviation AS x FROM measured
    UNION ALL SELECT 'variance_change', application_id, field_name, mean + (value - mean) * sqrt(1.5) FROM measured
)
SELECT scenario, application_id, max(x) FILTER (field_name = 'hoehe') AS hoehe,
    max(x) FILTER (field_name = 'laufzeit') AS laufzeit, max(x) FILTER (field_name = 'lebensalter') AS lebensalter
FROM altered
GROUP BY ALL
