WITH fill_source AS ({{history_cells}}),
filled AS (
    SELECT application_id, field_name, coalesce(feed.value, fill) AS value, feed.value IS NULL AND fill IS NOT NULL AS was_filled
    FROM ({{feed_features}}) AS feed LEFT JOIN ({{fill_values}}) USING (field_name)
)
SELECT application_id, {{typed_feature_columns}}, count(*) FILTER (was_filled)::INTEGER AS filled_cells
FROM filled
GROUP BY application_id
