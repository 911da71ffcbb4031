-- The median or the smallest most frequent value of each feature in `fill_source`.
SELECT field_name, quantile_cont(value, 0.5) AS fill FROM fill_source WHERE NOT whole GROUP BY field_name
UNION ALL
SELECT field_name, value
FROM fill_source WHERE whole AND value IS NOT NULL
GROUP BY field_name, value
QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, value) = 1
