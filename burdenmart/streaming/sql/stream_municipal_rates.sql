-- uses: study_admissions, parsed_estimates
WITH counts AS (
    SELECT munic_res AS cd_municipio, nu_ano, count(n_aih) AS admissions
    FROM study_admissions
    WHERE munic_res IS NOT NULL
    GROUP BY ALL
), sizes AS (
    SELECT cd_municipio, nu_ano, max(population) AS population FROM parsed_estimates GROUP BY ALL
)
SELECT *, 100000 * admissions / nullif(population, 0) AS admission_rate
FROM counts
LEFT JOIN sizes USING (cd_municipio, nu_ano)
