-- uses: both_facts
SELECT
    nu_ano,
    no_uf,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(vl_total)::DECIMAL(20, 2) AS cost,
    sum(nu_populacao_estimada) / 12 AS person_years,
    100000 * admissions / nullif(person_years, 0) AS admission_rate,
    100000 * deaths / nullif(person_years, 0) AS mortality_rate,
    cost::DOUBLE / nullif(person_years, 0) AS cost_per_capita,
    100 * deaths / nullif(admissions, 0) AS lethality,
    sum(qt_dias_permanencia) / nullif(admissions, 0) AS mean_stay
FROM both_facts
WHERE nu_ano BETWEEN 2015 AND 2019 AND no_uf IN ('ES', 'MG', 'SP') AND (
    qt_internacoes IS NULL OR desc_doenca IN ('DPOC', 'Câncer de Pulmão') AND desc_sexo = 'Feminino'
)
GROUP BY nu_ano, no_uf
HAVING admissions IS NOT NULL
