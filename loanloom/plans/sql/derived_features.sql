WITH numbers AS (
    SELECT application_id, {{feature_columns}}
    FROM (SELECT application_id, field_name, number AS value FROM ({{history_cells}})) GROUP BY application_id
)
SELECT application_id, hoehe * laufzeit AS hoehe_x_laufzeit, hoehe * lebensalter AS hoehe_x_lebensalter,
    laufzeit * lebensalter AS laufzeit_x_lebensalter,
    hoehe ^ 2 AS hoehe_pow_2, laufzeit ^ 2 AS laufzeit_pow_2, lebensalter ^ 2 AS lebensalter_pow_2,
    if(laufzeit = 0, 0, hoehe / laufzeit) AS hoehe_div_laufzeit,
    if(lebensalter = 0, 0, hoehe / lebensalter) AS hoehe_div_lebensalter,
    if(lebensalter = 0, 0, laufzeit / lebensalter) AS laufzeit_div_lebensalter
FROM numbers
