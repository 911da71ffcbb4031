WITH applicants AS (
    SELECT application_id, branch_id, target_bad, list(value ORDER BY field_name) AS fields, count(*) - count(value) AS gaps
    FROM ({{history_features}}) GROUP BY ALL
)
SELECT branch_id, count(*) AS row_count, sum(gaps)::BIGINT AS missing_cells,
    count(*) - count(target_bad) AS unlabelled_rows,
    count(*) - count(DISTINCT (fields, target_bad)) AS duplicate_rows,
    avg(target_bad) AS bad_share
FROM applicants
GROUP BY branch_id
