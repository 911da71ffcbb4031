-- Counts the `value`s of each `feature_name` and `part` of `measured` in `bin_count` equal bins.
WITH ranges AS (
    SELECT feature_name, part, bin_count, count(*) AS n,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo, max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM measured WHERE value IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT feature_name, part, least(floor(bin_count * (value - lo) / (hi - lo)), bin_count - 1)::INTEGER AS bin_no,
        count(*) AS found
    FROM measured JOIN ranges USING (feature_name, part, bin_count) WHERE value IS NOT NULL GROUP BY ALL
)
SELECT feature_name, part, bin_no, n, lo + bin_no * (hi - lo) / bin_count AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / bin_count AS bin_high, (hi - lo) / bin_count AS bin_width,
    coalesce(found, 0) AS row_count
FROM (SELECT *, unnest(range(bin_count))::INTEGER AS bin_no FROM ranges)
LEFT JOIN counts USING (feature_name, part, bin_no)
