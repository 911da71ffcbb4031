-- One row per application of a readable request and required field, with the field's valid value.
WITH bodies AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body_json) THEN body_json END AS body FROM score_requests
),
lists AS (
    SELECT request_id, if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [body::JSON]) AS items
    FROM bodies WHERE json_type(body) IN ('ARRAY', 'OBJECT')
),
items AS (SELECT request_id, generate_subscripts(items, 1)::INTEGER AS item_no, unnest(items) AS item FROM lists),
rules (place, field_name, low, high, whole, low_excluded) AS (VALUES
    (1, 'age', 18, 100, true, false), (2, 'gender', 0, 1, true, false), (3, 'income', 0, NULL, false, true),
    (4, 'employment_type', 0, 5, true, false), (5, 'credit_history', 0, 4, true, false),
    (6, 'loan_amount', 0, NULL, false, true), (7, 'loan_term', 1, 360, true, false),
    (8, 'existing_loans', 0, NULL, true, false), (9, 'debt_to_income_ratio', 0, 1, false, false)
),
texts AS (
    SELECT *, json_extract_string(item, '$.' || field_name) AS text
    FROM (SELECT *, unnest(range(1, 10)) AS place FROM items) JOIN rules USING (place)
)
SELECT request_id, item_no, place, field_name,
    CASE WHEN if(low_excluded, number > low, number >= low) AND number <= coalesce(high, number)
        AND (NOT whole OR number = floor(number)) THEN number END AS value
FROM (SELECT *, {{number_of_text}} AS number FROM texts)
