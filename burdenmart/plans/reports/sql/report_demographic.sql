-- uses: admission_fact_rows
SELECT
    CASE
        WHEN grouping(desc_sexo) = 0 THEN 'sex'
        WHEN grouping(desc_raca) = 0 THEN 'race'
        ELSE 'age_band'
    END AS breakdown,
    coalesce(desc_sexo, desc_faixa_etaria, desc_raca) AS label,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(vl_total)::DECIMAL(20, 2) AS cost
FROM admission_fact_rows
GROUP BY GROUPING SETS (desc_sexo, desc_faixa_etaria, desc_raca)
