-- The delivered rows that the monthly load stages, with their numbers.
-- uses: flagged_landing, listed_months
SELECT
    flagged_landing.*,
    nullif(regexp_extract(ano_cmpt, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_ano,
    nullif(regexp_extract(mes_cmpt, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_mes,
    nullif(regexp_extract(idade, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_idade,
    nullif(regexp_extract(dias_perm, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS stay_days,
    nullif(regexp_extract(uti_mes_to, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS intensive_days,
    nullif(regexp_extract(val_tot, '^ *([+-]?[0-9]{1,9}(\.[0-9]{1,2})?) *$', 1), '')::DECIMAL(15, 2)
        AS gross_cost
FROM flagged_landing
JOIN listed_months USING (file_year, file_month)
WHERE file_group = 'RD' AND is_sound AND (primary_matches OR secondary_matches)
