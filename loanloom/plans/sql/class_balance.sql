SELECT target_bad, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM ({{clean_fields}})
WHERE target_bad IS NOT NULL
GROUP BY target_bad
