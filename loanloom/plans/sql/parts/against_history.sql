-- The cells of each `subject` in `monitored`, each beside the whole history.
SELECT subject, field_name, whole, value, 0 AS ref, 1 AS cur FROM monitored
UNION ALL
SELECT subject, field_name, whole, value, ref, 0
FROM (SELECT field_name, whole, value, count(*) AS ref FROM ({{history_cells}}) GROUP BY ALL)
JOIN (SELECT DISTINCT subject, field_name FROM monitored) USING (field_name)
