SELECT field_name AS feature_name, coalesce(value::INTEGER::VARCHAR, 'missing') AS code_text,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM applications) AS row_share,
    row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, value NULLS LAST)::INTEGER AS rank_no
FROM ({{history_cells}})
WHERE whole AND field_name != 'kredit'
GROUP BY field_name, value
