-- uses: dim_calendar, dim_patient, dim_locality, dim_diagnosis, dim_facility
-- encloses: delivered_study_admissions, delivered_estimates
WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, *
    FROM delivered_study_admissions
    WHERE nu_mes IS NOT NULL AND munic_res || diag_princ || cnes IS NOT NULL
), placed AS (
    SELECT records.*, sk_localidade, sk_estabelecimento
    FROM records
    JOIN dim_calendar USING (nu_ano, nu_mes)
    JOIN dim_patient USING (nu_idade, desc_sexo, desc_raca)
    JOIN dim_locality ON cd_municipio = munic_res
    JOIN dim_diagnosis ON cd_cid = diag_princ
    JOIN dim_facility ON cd_cnes = cnes
), stacked AS (
    SELECT
        nu_ano,
        nu_mes,
        count(n_aih) AS admissions,
        sum(death_flag) AS deaths,
        sum(gross_cost * nu_fap)::DECIMAL(15, 2) AS cost
    FROM placed
    GROUP BY
        nu_ano, nu_mes, nu_idade, desc_sexo, desc_raca, diag_princ,
        sk_localidade, sk_estabelecimento
    UNION ALL BY NAME
    SELECT nu_ano, nu_mes, record_id AS unmatched FROM records ANTI JOIN placed USING (record_id)
    UNION ALL BY NAME
    SELECT nu_ano, nu_mes, population
    FROM delivered_estimates
    JOIN dim_locality USING (cd_municipio)
    JOIN dim_calendar USING (nu_ano)
    WHERE population IS NOT NULL
)
SELECT
    nu_ano,
    nu_mes,
    count(unmatched) AS n_unmatched,
    count(admissions) AS n_fact_rows,
    count(population) AS n_population_rows,
    sum(admissions)::BIGINT AS admissions,
    sum(deaths)::BIGINT AS deaths,
    sum(cost)::DECIMAL(20, 2) AS cost,
    sum(population)::BIGINT AS population
FROM stacked
GROUP BY nu_ano, nu_mes
