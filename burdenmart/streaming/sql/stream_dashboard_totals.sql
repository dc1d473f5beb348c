-- uses: study_admissions
SELECT
    nu_ano,
    nu_mes,
    desc_doenca,
    desc_sexo,
    count(n_aih) AS admissions,
    sum(death_flag)::BIGINT AS deaths,
    sum(stay_days)::BIGINT AS stay_days,
    sum(gross_cost * nu_fap)::DECIMAL(24, 4) AS cost
FROM study_admissions
WHERE nu_mes IS NOT NULL AND munic_res IS NOT NULL AND diag_princ IS NOT NULL AND cnes IS NOT NULL
GROUP BY ALL
