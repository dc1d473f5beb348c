-- uses: study_admissions
SELECT
    nu_ano,
    desc_doenca,
    desc_sexo,
    count(*) AS deaths,
    sum(80 - nu_idade)::BIGINT AS years_lost,
    sum(nu_fap)::DECIMAL(20, 2) AS attributable_deaths,
    sum(nu_fap * (80 - nu_idade))::DECIMAL(20, 2) AS attributable_years_lost
FROM study_admissions
WHERE death_flag = 1 AND nu_idade < 80 AND diag_princ IS NOT NULL
GROUP BY ALL
