-- One row per application and field, the raw label included.
WITH raw_cells AS (
    FROM (SELECT * EXCLUDE (mixed_type_col) FROM applications)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN ({{feature_names}}, kredit))
)
{{checked_cells}}
