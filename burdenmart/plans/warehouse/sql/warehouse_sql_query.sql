-- uses: admission_fact_rows
SELECT
    uf_cnes,
    nu_ano,
    nu_trimestre,
    desc_faixa_etaria,
    count(DISTINCT cd_cnes) AS n_facilities,
    sum(qt_internacoes)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(vl_total)::DECIMAL(20, 2) AS cost
FROM admission_fact_rows
GROUP BY ALL
