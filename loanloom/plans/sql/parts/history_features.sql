-- One row per application and feature, with the application's label.
WITH cells AS ({{history_cells}})
SELECT features.*, (labels.value = 0)::INTEGER AS target_bad
FROM cells AS features JOIN cells AS labels USING (application_id)
WHERE features.field_name != 'kredit' AND labels.field_name = 'kredit'
