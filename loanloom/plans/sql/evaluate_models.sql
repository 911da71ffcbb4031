WITH cases AS ({{test_cases}})
SELECT subject.evaluation_id, subject.model_name, * EXCLUDE (subject) FROM ({{metrics_of_cases}})
