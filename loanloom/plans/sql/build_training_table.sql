SELECT * EXCLUDE (copies, is_conflict)
FROM ({{distinct_inliers}})
WHERE NOT is_conflict AND target_bad IS NOT NULL
