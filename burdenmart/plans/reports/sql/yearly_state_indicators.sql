-- uses: both_facts
SELECT
    nu_ano,
    no_uf,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(vl_total)::DECIMAL(20, 2) AS cost,
    sum(nu_populacao_estimada) / 12 AS person_years,
    100000 * admissions / nullif(person_years, 0) AS admission_rate,
    cost::DOUBLE / nullif(person_years, 0) AS cost_per_capita
FROM both_facts
GROUP BY nu_ano, no_uf
HAVING admissions IS NOT NULL
