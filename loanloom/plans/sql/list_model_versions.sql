SELECT parts[2] AS experiment_name, parts[3] AS version_name,
    row_number() OVER (PARTITION BY parts[2] ORDER BY parts[3] DESC)::INTEGER AS rank_no,
    count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
    bool_or(ends_with(object_key, '/model.bin')) AS has_model
FROM (SELECT *, string_split(object_key, '/') AS parts FROM store_objects)
WHERE len(parts) > 3 AND parts[1] = 'models' AND parts[2] != '' AND parts[3] != ''
GROUP BY parts[2], parts[3]
