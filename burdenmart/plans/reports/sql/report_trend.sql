-- uses: both_facts
WITH yearly AS (
    SELECT
        nu_ano,
        sum(qt_internacoes)::BIGINT AS admissions,
        sum(qt_mortes)::BIGINT AS deaths,
        sum(vl_total)::DECIMAL(20, 2) AS cost,
        1200000 * admissions / nullif(sum(nu_populacao_estimada), 0) AS admission_rate
    FROM both_facts
    GROUP BY nu_ano
    HAVING admissions IS NOT NULL
)
SELECT
    y.*,
    100 * (y.admissions - p.admissions) / nullif(p.admissions, 0) AS admissions_change,
    100 * (y.deaths - p.deaths) / nullif(p.deaths, 0) AS deaths_change,
    100 * (y.cost - p.cost)::DOUBLE / nullif(p.cost, 0) AS cost_change,
    100 * (y.admission_rate - p.admission_rate) / nullif(p.admission_rate, 0) AS rate_change
FROM yearly AS y
LEFT JOIN yearly AS p ON p.nu_ano = y.nu_ano - 1
