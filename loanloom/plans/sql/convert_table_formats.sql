SELECT unnest(['csv', 'json', 'parquet']) AS format_name, application_id, submitted_at,
    clean.hoehe, clean.verw, target_bad, nullif(mixed_type_col, '') AS mixed_type_col
FROM ({{clean_fields}}) AS clean JOIN applications USING (application_id)
