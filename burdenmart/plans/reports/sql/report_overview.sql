-- uses: admission_fact_rows
SELECT
    grouping(desc_doenca) = 1 AS is_total,
    desc_doenca,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(vl_total)::DECIMAL(20, 2) AS cost
FROM admission_fact_rows
GROUP BY ROLLUP (desc_doenca)
