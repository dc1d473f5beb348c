-- uses: study_admissions, dim_locality, dim_facility
WITH localities AS (
    SELECT DISTINCT ON (cd_municipio) cd_municipio, no_uf FROM dim_locality ORDER BY sk_localidade
), facilities AS (
    SELECT DISTINCT ON (cd_cnes) cd_cnes, no_uf AS uf_cnes
    FROM dim_facility
    ORDER BY sk_estabelecimento
), fact AS (
    SELECT
        nu_ano, nu_mes, nu_idade, desc_sexo, desc_raca, munic_res, diag_princ, cnes, no_uf, uf_cnes,
        count(n_aih) AS admissions,
        sum(death_flag) AS deaths,
        sum(gross_cost * nu_fap)::DECIMAL(15, 2) AS cost
    FROM study_admissions
    JOIN localities ON cd_municipio = munic_res
    JOIN facilities ON cd_cnes = cnes
    WHERE nu_mes IS NOT NULL AND diag_princ IS NOT NULL
    GROUP BY ALL
)
SELECT
    nu_ano,
    no_uf,
    uf_cnes,
    count(*) AS n_fact_rows,
    sum(admissions)::BIGINT AS admissions,
    sum(deaths)::BIGINT AS deaths,
    sum(cost)::DECIMAL(20, 2) AS cost
FROM fact
GROUP BY ALL
