WITH wide_table AS ({{build_training_table}}),
measured AS (SELECT field_name AS feature_name, target_bad AS part, value, 20 AS bin_count FROM ({{cells_of_table}}))
SELECT feature_name, part AS target_bad, bin_no, bin_low, bin_high, row_count FROM ({{histogram_bins}})
