-- The sums of both facts by month and state of residence.
-- uses: both_facts
SELECT
    nu_ano,
    nu_mes,
    no_uf,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(vl_total)::DECIMAL(20, 2) AS cost,
    sum(nu_populacao_estimada)::BIGINT AS population
FROM both_facts
GROUP BY ALL
