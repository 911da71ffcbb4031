-- Ranks `candidate_cells` by mutual information with the label.
WITH shares AS (
    SELECT feature_name, count(*) AS joint,
        sum(count(*)) OVER (PARTITION BY feature_name, level)::DOUBLE AS of_level,
        sum(count(*)) OVER (PARTITION BY feature_name, target_bad)::DOUBLE AS of_label,
        sum(count(*)) OVER (PARTITION BY feature_name)::DOUBLE AS n
    FROM candidate_cells GROUP BY feature_name, level, target_bad
),
scores AS (
    SELECT feature_name, sum(joint / n * ln(joint * n / (of_level * of_label))) AS mutual_info
    FROM shares GROUP BY feature_name
)
SELECT *, row_number() OVER (ORDER BY round(mutual_info, 10) DESC, feature_name)::INTEGER AS rank_no FROM scores
