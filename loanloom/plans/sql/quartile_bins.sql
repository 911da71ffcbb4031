WITH edge_lists AS (
    SELECT field_name, list_sort(list_distinct(quantile_cont(value, [0, 0.25, 0.5, 0.75, 1]))) AS edges
    FROM ({{history_cells}}) WHERE NOT whole GROUP BY field_name
),
binned AS (SELECT *, {{quartile_bin}} AS bin FROM ({{feed_features}}) LEFT JOIN edge_lists USING (field_name))
SELECT application_id, max(bin) FILTER (field_name = 'hoehe') AS hoehe_bin,
    max(bin) FILTER (field_name = 'laufzeit') AS laufzeit_bin,
    max(bin) FILTER (field_name = 'lebensalter') AS lebensalter_bin
FROM binned
GROUP BY application_id
