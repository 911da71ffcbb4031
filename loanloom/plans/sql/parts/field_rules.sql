-- The numbers that each raw field allows.
SELECT field_name, low::DOUBLE AS low, high::DOUBLE AS high, whole
FROM (VALUES
    ('laufkont', 1, 4, true), ('laufzeit', 4, 72, false), ('moral', 0, 4, true), ('verw', 0, 10, true),
    ('hoehe', 250, NULL, false), ('sparkont', 1, 5, true), ('beszeit', 1, 5, true), ('rate', 1, 4, true),
    ('famges', 1, 4, true), ('buerge', 1, 3, true), ('wohnzeit', 1, 4, true), ('verm', 1, 4, true),
    ('lebensalter', 18, 75, false), ('weitkred', 1, 3, true), ('wohn', 1, 3, true), ('bishkred', 1, 4, true),
    ('beruf', 1, 4, true), ('pers', 1, 2, true), ('telef', 1, 2, true), ('gastarb', 1, 2, true),
    ('kredit', 0, 1, true)
) AS rules (field_name, low, high, whole)
