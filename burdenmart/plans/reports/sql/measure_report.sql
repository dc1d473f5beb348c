-- uses: admission_fact_rows, population_fact_rows
WITH sums AS (
    SELECT
        desc_doenca,
        desc_sexo,
        sum(qt_internacoes)::BIGINT AS admissions,
        sum(qt_mortes)::BIGINT AS deaths,
        sum(vl_total)::DECIMAL(20, 2) AS cost,
        sum(qt_dias_permanencia)::BIGINT AS stay_days,
        (SELECT sum(nu_populacao_estimada) / 12 FROM population_fact_rows) AS person_years
    FROM admission_fact_rows
    GROUP BY desc_doenca, desc_sexo
)
SELECT
    *,
    100000 * admissions / nullif(person_years, 0) AS admission_rate,
    100000 * deaths / nullif(person_years, 0) AS mortality_rate,
    cost::DOUBLE / nullif(person_years, 0) AS cost_per_capita,
    100 * deaths / nullif(admissions, 0) AS lethality,
    stay_days / nullif(admissions, 0) AS mean_stay
FROM sums
