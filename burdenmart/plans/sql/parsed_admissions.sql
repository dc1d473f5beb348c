-- Every staged record with its numbers, dates and labels; unreadable values are null.
-- uses: disease_rules
SELECT
    raw_sih.*,
    nullif(regexp_extract(ano_cmpt, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_ano,
    nullif(regexp_extract(mes_cmpt, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_mes,
    nullif(regexp_extract(idade, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS nu_idade,
    nullif(regexp_extract(dias_perm, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS stay_days,
    nullif(regexp_extract(morte, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT AS death_flag,
    nullif(regexp_extract(val_tot, '^ *([+-]?[0-9]{1,9}(\.[0-9]{1,2})?) *$', 1), '')::DECIMAL(15, 2)
        AS gross_cost,
    try_strptime(regexp_extract(nasc, '^(19|20)[0-9]{6}$'), '%Y%m%d')::DATE AS born,
    try_strptime(regexp_extract(dt_inter, '^(19|20)[0-9]{6}$'), '%Y%m%d')::DATE AS admitted,
    CASE sexo WHEN '1' THEN 'Masculino' WHEN '3' THEN 'Feminino' ELSE 'Desconhecido' END
        AS desc_sexo,
    coalesce(races.label, 'Sem Informação') AS desc_raca,
    CASE
        WHEN nu_idade >= 80 THEN '80 anos ou mais'
        WHEN nu_idade >= 40 THEN format('{0}0 a {0}9 anos', nu_idade // 10)
        WHEN nu_idade >= 35 THEN '35 a 39 anos'
    END AS desc_faixa_etaria,
    left(diag_princ, 3) AS category,
    coalesce(rules.desc_doenca, 'Outros') AS desc_doenca,
    coalesce(rules.nu_fap, 0)::DECIMAL(3, 2) AS nu_fap
FROM raw_sih
LEFT JOIN (
    VALUES ('01', 'Branca'), ('02', 'Preta'), ('03', 'Parda'), ('04', 'Amarela'), ('05', 'Indígena')
) AS races (code, label) ON races.code = raca_cor
LEFT JOIN disease_rules AS rules ON left(diag_princ, 3) BETWEEN first_category AND last_category
