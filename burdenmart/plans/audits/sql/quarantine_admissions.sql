WITH parsed AS (
    SELECT
        *,
        nullif(regexp_extract(ano_cmpt, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_ano,
        nullif(regexp_extract(mes_cmpt, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_mes,
        nullif(regexp_extract(idade, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_idade,
        nullif(regexp_extract(dias_perm, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS stay_days,
        nullif(regexp_extract(morte, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS death_flag,
        nullif(regexp_extract(val_tot, '^ *([+-]?[0-9]{1,9}(\.[0-9]{1,2})?) *$', 1), '')::DOUBLE
            AS gross_cost
    FROM sih_landing
)
SELECT
    file_group, file_uf, file_year, file_month, n_aih,
    concat_ws(
        ',',
        if(regexp_full_match(n_aih, '[0-9]{13}') AND n_aih <> '0000000000000', NULL, 'number'),
        if(nu_ano = file_year AND nu_mes = file_month, NULL, 'period'),
        if(regexp_full_match(munic_res, '[0-9]{6}'), NULL, 'residence'),
        if(regexp_full_match(cnes, '[0-9]{7}'), NULL, 'facility'),
        if(regexp_full_match(diag_princ, '[A-Z][0-9]{2,3}'), NULL, 'diagnosis'),
        if(nu_idade >= 0, NULL, 'age'),
        if(stay_days >= 0, NULL, 'stay'),
        if(death_flag IN (0, 1), NULL, 'death'),
        if(gross_cost >= 0, NULL, 'cost')
    ) AS reasons
FROM parsed
WHERE reasons <> ''
