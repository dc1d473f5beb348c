-- uses: study_admissions
WITH at_risk AS (
    SELECT
        cnes,
        death_flag,
        avg(death_flag) OVER (PARTITION BY category, desc_sexo, desc_faixa_etaria) AS risk
    FROM study_admissions
    WHERE death_flag IN (0, 1) AND cnes IS NOT NULL AND diag_princ IS NOT NULL
)
SELECT
    cnes AS cd_cnes,
    count(*) AS n_rows,
    sum(death_flag)::BIGINT AS deaths,
    sum(risk) AS expected_deaths,
    deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM at_risk
GROUP BY cnes
