-- The usable test cases, with each evaluated model as a `subject`.
SELECT *, {'evaluation_id': evaluation_id, 'model_name': model_name} AS subject
FROM holdout_scores WHERE fold_no = 0 AND target_bad IN (0, 1) AND prediction IN (0, 1)
