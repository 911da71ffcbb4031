SELECT coalesce(submitted_at, arrived_at)::DATE AS event_date, count(DISTINCT application_id) AS row_count,
    count(DISTINCT application_id) FILTER (arrived_at > submitted_at + INTERVAL 1 HOUR) AS late_rows,
    count(*) - count(number) AS missing_cells,
    count(number) FILTER (whole AND value IS NULL) AS invalid_code_cells,
    count(number) FILTER (NOT whole AND value IS NULL) AS out_of_range_cells,
    row_count - count(DISTINCT application_id) FILTER (value IS NULL) AS clean_rows
FROM ({{feed_features}})
GROUP BY event_date
