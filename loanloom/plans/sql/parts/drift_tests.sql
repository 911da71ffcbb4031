-- The drift test of each `subject` and feature, from the counts `ref` and `cur` of values in `sides`.
WITH counts AS (
    SELECT subject, field_name, whole, value, sum(ref)::DOUBLE AS ref, sum(cur)::DOUBLE AS cur
    FROM sides WHERE value IS NOT NULL GROUP BY subject, field_name, whole, value
),
margins AS (
    SELECT *, sum(ref) OVER feature AS n, sum(cur) OVER feature AS m, count(*) OVER feature - 1 AS degrees,
        sum(ref) OVER upwards AS ref_below, sum(cur) OVER upwards AS cur_below
    FROM counts
    WINDOW feature AS (PARTITION BY subject, field_name), upwards AS (PARTITION BY subject, field_name ORDER BY value)
),
expectations AS (
    SELECT *, (ref + cur) * n / (n + m) AS ref_expected, (ref + cur) * m / (n + m) AS cur_expected,
        if(degrees = 1, 0.5, 0) AS correction
    FROM margins WHERE n > 0 AND m > 0 AND (degrees > 0 OR NOT whole)
),
statistics AS (
    SELECT subject, field_name, whole, n, m, degrees,
        if(whole,
            sum(greatest(abs(ref - ref_expected) - correction, 0) ^ 2 / ref_expected
                + greatest(abs(cur - cur_expected) - correction, 0) ^ 2 / cur_expected),
            max(abs(ref_below / n - cur_below / m))) AS x
    FROM expectations GROUP BY subject, field_name, whole, n, m, degrees
),
-- The chi-square tail is integrated numerically on a logarithmic grid.
tails AS (
    SELECT *, CASE
        WHEN x = 0 THEN 1
        WHEN whole THEN list_sum([
            exp(u / 5 + (degrees / 2 - 1) * ln(x / 2 + exp(u / 5)) - x / 2 - exp(u / 5) - lgamma(degrees / 2)) / 5
            FOR u IN range(-300, 30)
        ])
        WHEN x * x * n * m / (n + m) < 0.01 THEN 1
        ELSE 2 * list_sum([if(k % 2 = 1, 1, -1) * exp(-2 * k * k * x * x * n * m / (n + m)) FOR k IN range(1, 100)])
    END AS tail
    FROM statistics
)
SELECT subject, field_name AS feature_name, if(whole, 'chi_square', 'ks') AS test_name,
    n::BIGINT AS reference_count, m::BIGINT AS current_count, degrees::INTEGER AS degrees_of_freedom,
    x AS test_statistic, if(tail < 1e-9, 0, tail) AS p_value, tail < 0.05 AND (whole OR x > 0.3) AS drift_detected
FROM tails
