-- The quality metrics of each `subject` in `cases`.
WITH usable AS (FROM cases WHERE target_bad IN (0, 1) AND prediction IN (0, 1)),
by_label AS (
    SELECT subject, sum(support)::BIGINT AS case_count, sum(hits) / sum(support) AS accuracy,
        sum(support * precision_score) / sum(support) AS weighted_precision,
        sum(support * recall_score) / sum(support) AS weighted_recall,
        sum(support * f1_score) / sum(support) AS weighted_f1,
        coalesce(max(f1_score) FILTER (class_no = 1), 0) AS bad_f1
    FROM ({{class_scores}}) GROUP BY subject
),
ranked AS (
    SELECT subject, target_bad,
        rank() OVER (PARTITION BY subject ORDER BY prob_class_1)
            + (count(*) OVER (PARTITION BY subject, prob_class_1) - 1) / 2 AS mid_rank,
        avg(target_bad) OVER (PARTITION BY subject ORDER BY prob_class_1 DESC) AS precision_here
    FROM usable WHERE isfinite(prob_class_1) AND prob_class_1 BETWEEN 0 AND 1
),
by_score AS (
    SELECT subject,
        (avg(mid_rank) FILTER (target_bad = 1) - (sum(target_bad) + 1) / 2) / sum(1 - target_bad) AS roc_auc,
        avg(precision_here) FILTER (target_bad = 1) AS average_precision
    FROM ranked GROUP BY subject HAVING count(DISTINCT target_bad) = 2
)
FROM by_label LEFT JOIN by_score USING (subject)
