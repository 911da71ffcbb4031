SELECT row_number() OVER (ORDER BY missing_count DESC, field_name)::INTEGER AS rank_no, *
FROM (
    SELECT if(field_name = 'kredit', 'target_bad', field_name) AS field_name,
        count(*) - count(value) AS missing_count, 100 * missing_count / count(*) AS missing_pct
    FROM ({{history_cells}}) GROUP BY 1
)
WHERE missing_count > 0
QUALIFY rank_no <= 10
