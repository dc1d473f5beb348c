-- uses: admission_fact_rows
SELECT
    nu_ano,
    nu_mes,
    uf_cnes,
    count(*) AS n_fact_rows,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(qt_dias_permanencia)::BIGINT AS stay_days,
    sum(vl_total)::DECIMAL(20, 2) AS cost
FROM admission_fact_rows
GROUP BY ALL
