SELECT application_id, label AS target_bad, reported_at,
    min(reported_at) OVER (PARTITION BY application_id) AS first_reported_at
FROM ({{usable_reports}})
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY reported_at DESC, label DESC) = 1
