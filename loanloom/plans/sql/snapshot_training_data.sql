WITH loans AS (
    SELECT year(submitted_at) AS submitted_in, value, target_bad
    FROM ({{history_features}}) WHERE field_name = 'hoehe' AND target_bad IS NOT NULL
),
years AS (SELECT DISTINCT submitted_in AS last_year FROM loans WHERE submitted_in IS NOT NULL)
SELECT 'baseline' AS experiment_name, printf('v%04d1231_235959', last_year) AS version_name,
    count(*) AS row_count, count(*) FILTER (target_bad = 1) AS bad_rows, sum(value) AS total_hoehe,
    last_year = max(last_year) OVER () AS is_latest
FROM years JOIN loans ON coalesce(submitted_in, last_year) <= last_year
GROUP BY last_year
