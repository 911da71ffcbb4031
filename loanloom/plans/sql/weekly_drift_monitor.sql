WITH monitored AS (
    SELECT date_trunc('week', submitted_at)::DATE AS subject, * FROM ({{feed_features}}) WHERE submitted_at IS NOT NULL
),
sides AS ({{against_history}}),
weeks AS (SELECT subject, count(DISTINCT application_id) AS row_count FROM monitored GROUP BY subject)
SELECT subject AS week_start, row_count, {{verdict_columns}}
FROM weeks LEFT JOIN ({{drift_tests}}) AS tests USING (subject)
GROUP BY subject, row_count
