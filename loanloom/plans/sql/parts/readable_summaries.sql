-- The summaries that are JSON objects, each with the id of its study's first one.
SELECT summary_id, study_id, document,
    first(summary_id) OVER (PARTITION BY study_id ORDER BY written_at, summary_id) AS baseline_id,
    coalesce(json_keys(document, '$.model_metrics'), []) AS models
FROM (SELECT *, CASE WHEN json_valid(summary_json) THEN summary_json END AS document FROM run_summaries)
WHERE json_type(document) = 'OBJECT'
