-- The first of each set of equal filled inliers, with its number of copies and whether labels conflict.
SELECT min(application_id) AS application_id, {{feature_names}}, target_bad, count(*) AS copies,
    count(target_bad) OVER (PARTITION BY {{feature_names}}) = 2 AS is_conflict
FROM ({{filled_inliers}})
GROUP BY {{feature_names}}, target_bad
