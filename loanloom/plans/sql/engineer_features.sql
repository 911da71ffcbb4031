WITH wide_table AS ({{process_applications}}),
learned AS ({{cells_of_table}}),
applied AS (FROM learned),
candidate_cells AS ({{candidates}}),
selected AS (
    SELECT feature_name, row_number() OVER (ORDER BY feature_name) AS place
    FROM ({{information_ranking}}) WHERE rank_no <= 15
)
SELECT application_id, {{numbered_feature_columns}}, target_bad
FROM candidate_cells JOIN selected USING (feature_name)
GROUP BY application_id, target_bad
