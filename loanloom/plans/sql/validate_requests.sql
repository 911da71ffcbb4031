SELECT request_id, item_no, count(value) = 9 AS accepted,
    coalesce(string_agg(field_name, ',' ORDER BY place) FILTER (value IS NULL), '') AS reasons
FROM ({{request_cells}})
GROUP BY request_id, item_no
UNION ALL
SELECT DISTINCT request_id, 0, false, 'body'
FROM score_requests
WHERE CASE WHEN json_valid(body_json) THEN json_type(body_json) NOT IN ('ARRAY', 'OBJECT') ELSE true END
