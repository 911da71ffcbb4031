SELECT min(application_id) AS first_application_id, count(*) AS row_count,
    count(*) FILTER (target_bad = 1) AS bad_rows,
    count(*) FILTER (target_bad = 0) AS good_rows,
    count(*) FILTER (target_bad IS NULL) AS unlabelled_rows,
    count(*) - count(DISTINCT coalesce(target_bad, -1)) AS surplus_rows,
    count(DISTINCT target_bad) = 2 AS is_conflict
FROM ({{clean_fields}})
GROUP BY {{feature_names}}
HAVING count(*) > 1
