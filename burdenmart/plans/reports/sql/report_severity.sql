-- uses: admission_fact_rows
SELECT
    desc_doenca,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(qt_dias_permanencia)::BIGINT AS stay_days,
    100 * deaths / nullif(admissions, 0) AS lethality,
    stay_days / nullif(admissions, 0) AS mean_stay
FROM admission_fact_rows
GROUP BY desc_doenca
