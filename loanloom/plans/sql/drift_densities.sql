WITH measured AS (
    SELECT field_name AS feature_name, 'reference' AS part, value, 30 AS bin_count FROM ({{history_cells}}) WHERE NOT whole
    UNION ALL SELECT field_name, 'current', value, 30 FROM ({{feed_features}}) WHERE NOT whole
)
SELECT feature_name, part AS side_name, bin_no, bin_low, bin_width, row_count, row_count / (n * bin_width) AS density
FROM ({{histogram_bins}})
