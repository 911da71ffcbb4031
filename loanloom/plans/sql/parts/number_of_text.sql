-- The finite plain decimal that the column `text` spells, with 0 for negative zero.
CASE WHEN regexp_full_match(text, '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
    AND isfinite(TRY_CAST(regexp_replace(text, '\s', '', 'g') AS DOUBLE))
    THEN coalesce(nullif(TRY_CAST(regexp_replace(text, '\s', '', 'g') AS DOUBLE), 0), 0) END
