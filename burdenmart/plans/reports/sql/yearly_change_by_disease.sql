-- uses: admission_fact_rows
WITH yearly AS (
    SELECT
        no_uf,
        desc_doenca,
        nu_ano,
        sum(qt_internacoes)::BIGINT AS admissions,
        sum(vl_total)::DECIMAL(20, 2) AS cost
    FROM admission_fact_rows
    GROUP BY ALL
)
SELECT
    y.*,
    100 * (y.admissions - p.admissions) / nullif(p.admissions, 0) AS admissions_change,
    100 * (y.cost - p.cost)::DOUBLE / nullif(p.cost, 0) AS cost_change
FROM yearly AS y
LEFT JOIN yearly AS p ON p.no_uf IS NOT DISTINCT FROM y.no_uf
    AND p.desc_doenca = y.desc_doenca
    AND p.nu_ano = y.nu_ano - 1
