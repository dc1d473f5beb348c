-- Every staged population estimate with its numbers and the pieces of its label.
SELECT
    d1c,
    d1n,
    left(d1c, 6) AS cd_municipio,
    nullif(regexp_extract(d2c, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_ano,
    nullif(regexp_extract(v, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::BIGINT AS population,
    trim(split_part(d1n, ' - ', 1), ' ') AS place_name,
    trim(split_part(d1n, ' - ', 2), ' ') AS place_state
FROM raw_ibge
