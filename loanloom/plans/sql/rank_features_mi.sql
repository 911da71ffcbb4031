WITH wide_table AS ({{build_training_table}}),
learned AS ({{cells_of_table}}),
applied AS (FROM learned),
candidate_cells AS ({{candidates}})
SELECT *, rank_no <= 15 AS is_selected FROM ({{information_ranking}})
