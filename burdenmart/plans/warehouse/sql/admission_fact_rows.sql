-- The rows of the admission fact with all attributes of their members.
-- uses: study_admissions, dim_calendar, dim_locality, dim_facility
SELECT
    nu_ano, nu_mes, nu_trimestre,
    nu_idade, desc_sexo, desc_raca, desc_faixa_etaria,
    cd_municipio, no_municipio, dim_locality.no_uf,
    diag_princ AS cd_cid, desc_doenca,
    cd_cnes, dim_facility.no_uf AS uf_cnes,
    count(n_aih) AS qt_internacoes,
    sum(death_flag)::BIGINT AS qt_mortes,
    sum(stay_days)::BIGINT AS qt_dias_permanencia,
    sum(gross_cost * nu_fap)::DECIMAL(15, 2) AS vl_total
FROM study_admissions
JOIN dim_calendar USING (nu_ano, nu_mes)
JOIN dim_locality ON cd_municipio = munic_res
JOIN dim_facility ON cd_cnes = cnes
WHERE diag_princ IS NOT NULL
GROUP BY ALL
