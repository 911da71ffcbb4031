-- Aggregates that turn cells back into one column per feature, with codes as integers.
max(value) FILTER (field_name = 'laufkont')::INTEGER AS laufkont,
max(value) FILTER (field_name = 'laufzeit') AS laufzeit,
max(value) FILTER (field_name = 'moral')::INTEGER AS moral,
max(value) FILTER (field_name = 'verw')::INTEGER AS verw,
max(value) FILTER (field_name = 'hoehe') AS hoehe,
max(value) FILTER (field_name = 'sparkont')::INTEGER AS sparkont,
max(value) FILTER (field_name = 'beszeit')::INTEGER AS beszeit,
max(value) FILTER (field_name = 'rate')::INTEGER AS rate,
max(value) FILTER (field_name = 'famges')::INTEGER AS famges,
max(value) FILTER (field_name = 'buerge')::INTEGER AS buerge,
max(value) FILTER (field_name = 'wohnzeit')::INTEGER AS wohnzeit,
max(value) FILTER (field_name = 'verm')::INTEGER AS verm,
max(value) FILTER (field_name = 'lebensalter') AS lebensalter,
max(value) FILTER (field_name = 'weitkred')::INTEGER AS weitkred,
max(value) FILTER (field_name = 'wohn')::INTEGER AS wohn,
max(value) FILTER (field_name = 'bishkred')::INTEGER AS bishkred,
max(value) FILTER (field_name = 'beruf')::INTEGER AS beruf,
max(value) FILTER (field_name = 'pers')::INTEGER AS pers,
max(value) FILTER (field_name = 'telef')::INTEGER AS telef,
max(value) FILTER (field_name = 'gastarb')::INTEGER AS gastarb
