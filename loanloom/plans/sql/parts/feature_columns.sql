-- Aggregates that turn cells back into one column per feature, all of the cells' own type.
max(value) FILTER (field_name = 'laufkont') AS laufkont,
max(value) FILTER (field_name = 'laufzeit') AS laufzeit,
max(value) FILTER (field_name = 'moral') AS moral,
max(value) FILTER (field_name = 'verw') AS verw,
max(value) FILTER (field_name = 'hoehe') AS hoehe,
max(value) FILTER (field_name = 'sparkont') AS sparkont,
max(value) FILTER (field_name = 'beszeit') AS beszeit,
max(value) FILTER (field_name = 'rate') AS rate,
max(value) FILTER (field_name = 'famges') AS famges,
max(value) FILTER (field_name = 'buerge') AS buerge,
max(value) FILTER (field_name = 'wohnzeit') AS wohnzeit,
max(value) FILTER (field_name = 'verm') AS verm,
max(value) FILTER (field_name = 'lebensalter') AS lebensalter,
max(value) FILTER (field_name = 'weitkred') AS weitkred,
max(value) FILTER (field_name = 'wohn') AS wohn,
max(value) FILTER (field_name = 'bishkred') AS bishkred,
max(value) FILTER (field_name = 'beruf') AS beruf,
max(value) FILTER (field_name = 'pers') AS pers,
max(value) FILTER (field_name = 'telef') AS telef,
max(value) FILTER (field_name = 'gastarb') AS gastarb
