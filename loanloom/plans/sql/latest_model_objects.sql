SELECT parts[2] AS experiment_name, object_key, size_bytes, modified_at, count(*) OVER experiment AS model_count
FROM (SELECT *, string_split(object_key, '/') AS parts FROM store_objects)
WHERE len(parts) > 2 AND parts[1] = 'models' AND parts[2] != '' AND parts[-1] = 'model.bin'
WINDOW experiment AS (PARTITION BY parts[2])
QUALIFY object_key = max(object_key) OVER experiment
