-- uses: study_admissions
SELECT
    nu_ano,
    desc_doenca,
    count(*) AS n_rows,
    sum(death_flag)::BIGINT AS deaths,
    sum(stay_days)::BIGINT AS stay_days,
    sum(gross_cost)::DECIMAL(20, 2) AS gross_cost,
    sum(nu_fap)::DECIMAL(20, 2) AS attributable_admissions,
    sum(death_flag * nu_fap)::DECIMAL(20, 2) AS attributable_deaths,
    sum(stay_days * nu_fap)::DECIMAL(20, 2) AS attributable_days,
    sum(gross_cost * nu_fap)::DECIMAL(24, 4) AS attributable_cost
FROM study_admissions
WHERE diag_princ IS NOT NULL
GROUP BY ALL
