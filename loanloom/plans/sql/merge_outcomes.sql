WITH labels AS (
    SELECT application_id, first(label ORDER BY reported_at DESC, label DESC) AS target_bad,
        max(reported_at) AS reported_at, count(DISTINCT label) AS label_count
    FROM ({{usable_reports}}) GROUP BY application_id
)
SELECT DISTINCT application_id, submitted_at, target_bad, reported_at, coalesce(label_count = 2, false) AS was_corrected
FROM new_applications LEFT JOIN labels USING (application_id)
