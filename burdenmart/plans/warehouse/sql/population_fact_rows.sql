-- The rows of the population fact with the attributes of their members.
-- uses: parsed_estimates, dim_calendar, dim_locality
SELECT
    nu_ano, nu_mes, nu_trimestre, cd_municipio, no_municipio, no_uf,
    population AS nu_populacao_estimada
FROM parsed_estimates
JOIN dim_locality USING (cd_municipio)
JOIN dim_calendar USING (nu_ano)
WHERE population IS NOT NULL
