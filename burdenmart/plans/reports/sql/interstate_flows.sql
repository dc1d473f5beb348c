-- uses: admission_fact_rows
WITH flows AS (
    SELECT
        nu_ano,
        no_uf,
        uf_cnes,
        sum(qt_internacoes)::BIGINT AS admissions,
        sum(vl_total)::DECIMAL(20, 2) AS cost
    FROM admission_fact_rows
    GROUP BY ALL
)
SELECT
    *,
    admissions / nullif(sum(admissions) OVER (PARTITION BY nu_ano, no_uf), 0) AS share_of_residents,
    admissions / nullif(sum(admissions) OVER (PARTITION BY nu_ano, uf_cnes), 0) AS share_of_treated
FROM flows
