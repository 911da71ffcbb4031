-- Aggregates that turn the cells of the selected candidates into 15 numbered columns.
string_agg(feature_name, ',' ORDER BY place) AS feature_names,
max(value) FILTER (place = 1) AS feature_1,
max(value) FILTER (place = 2) AS feature_2,
max(value) FILTER (place = 3) AS feature_3,
max(value) FILTER (place = 4) AS feature_4,
max(value) FILTER (place = 5) AS feature_5,
max(value) FILTER (place = 6) AS feature_6,
max(value) FILTER (place = 7) AS feature_7,
max(value) FILTER (place = 8) AS feature_8,
max(value) FILTER (place = 9) AS feature_9,
max(value) FILTER (place = 10) AS feature_10,
max(value) FILTER (place = 11) AS feature_11,
max(value) FILTER (place = 12) AS feature_12,
max(value) FILTER (place = 13) AS feature_13,
max(value) FILTER (place = 14) AS feature_14,
max(value) FILTER (place = 15) AS feature_15
