-- The outcome reports that hold a label.
SELECT application_id, reported_at, (number = 0)::INTEGER AS label
FROM (SELECT *, {{number_of_text}} AS number FROM (SELECT *, kredit AS text FROM loan_outcomes))
WHERE number IN (0, 1)
