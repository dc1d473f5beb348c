-- uses: both_facts
SELECT
    no_municipio,
    no_uf,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(nu_populacao_estimada) / 12 AS person_years,
    1200000 * admissions / nullif(sum(nu_populacao_estimada), 0) AS admission_rate,
    100000 * deaths / nullif(person_years, 0) AS mortality_rate,
    (dense_rank() OVER (ORDER BY admission_rate DESC NULLS LAST))::INT AS rate_rank
FROM both_facts
GROUP BY no_municipio, no_uf
HAVING admissions IS NOT NULL
