-- uses: admission_fact_rows
WITH totals AS (
    SELECT
        uf_cnes,
        nu_ano,
        cd_cnes,
        sum(qt_internacoes)::BIGINT AS admissions,
        sum(vl_total)::DECIMAL(20, 2) AS cost
    FROM admission_fact_rows
    GROUP BY ALL
)
SELECT
    uf_cnes,
    nu_ano,
    (row_number() OVER (PARTITION BY uf_cnes, nu_ano ORDER BY cost DESC, cd_cnes))::INT
        AS cost_rank,
    cd_cnes,
    admissions,
    cost,
    cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY uf_cnes, nu_ano), 0) AS cost_share
FROM totals
WHERE cost IS NOT NULL
QUALIFY cost_rank <= 10
