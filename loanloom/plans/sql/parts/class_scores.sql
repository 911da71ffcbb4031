-- Precision, recall and F1 of each class that occurs for a `subject` in `usable`.
SELECT subject, class_no, support, hits,
    if(flagged = 0, 0, hits / flagged) AS precision_score,
    if(support = 0, 0, hits / support) AS recall_score,
    2 * hits / (flagged + support) AS f1_score
FROM (
    SELECT subject, class_no, count(*) FILTER (target_bad = class_no) AS support,
        count(*) FILTER (prediction = class_no) AS flagged, count(*) FILTER (target_bad = prediction) AS hits
    FROM (SELECT *, unnest(list_distinct([target_bad, prediction])) AS class_no FROM usable)
    GROUP BY subject, class_no
)
