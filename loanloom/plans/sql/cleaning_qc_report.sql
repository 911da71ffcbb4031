WITH breaches AS (FROM ({{history_cells}}) WHERE number IS NOT NULL AND value IS NULL)
SELECT (SELECT count(*) FROM applications) AS input_rows,
    (SELECT count(*) FROM breaches WHERE whole) AS invalid_code_cells,
    (SELECT count(*) FROM breaches WHERE NOT whole) AS out_of_range_cells,
    ((SELECT count(*) FROM applications) - coalesce(sum(copies), 0))::BIGINT AS removed_amount,
    coalesce(sum(copies - 1), 0)::BIGINT AS removed_exact,
    count(*) FILTER (is_conflict) AS removed_conflict,
    count(*) FILTER (NOT is_conflict) AS clean_rows,
    100 * avg((target_bad IS NULL)::INTEGER) FILTER (NOT is_conflict) AS missing_label_pct,
    avg(target_bad) FILTER (NOT is_conflict) AS bad_share
FROM ({{distinct_inliers}})
