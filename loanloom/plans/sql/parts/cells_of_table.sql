-- One row per row of `wide_table` and feature.
SELECT application_id, target_bad, field_name, whole, value
FROM (
    FROM (SELECT application_id, target_bad, COLUMNS(* EXCLUDE (application_id, target_bad))::DOUBLE FROM wide_table)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN ({{feature_names}}))
)
JOIN ({{field_rules}}) USING (field_name)
