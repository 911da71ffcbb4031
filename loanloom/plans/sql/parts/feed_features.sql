-- One row per distinct new application and feature.
WITH raw_cells AS (
    FROM (SELECT DISTINCT * FROM new_applications)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN ({{feature_names}}))
)
{{checked_cells}}
