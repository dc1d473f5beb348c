-- uses: both_facts
SELECT
    cd_municipio,
    nu_ano,
    nu_trimestre,
    coalesce(sum(qt_internacoes), 0)::BIGINT AS admissions,
    sum(qt_mortes)::BIGINT AS deaths,
    sum(vl_total)::DECIMAL(20, 2) AS cost,
    sum(nu_populacao_estimada) / 12 AS person_years,
    100000 * admissions / nullif(person_years, 0) AS admission_rate
FROM both_facts
GROUP BY cd_municipio, nu_ano, nu_trimestre
