-- What each cell of `scored_cells` adds to the log-odds of each stored model.
SELECT model_name, row_key, field_name,
    sum(weight * if(code_value IS NULL, coalesce(value, fill_value), (coalesce(value, fill_value) = code_value)::INTEGER))
        AS effect
FROM scored_cells JOIN model_terms USING (field_name) GROUP BY ALL
