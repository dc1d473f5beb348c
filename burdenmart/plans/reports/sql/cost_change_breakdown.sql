-- uses: admission_fact_rows
WITH totals AS (
    SELECT no_uf, nu_ano, desc_doenca, sum(qt_internacoes) AS n, sum(vl_total) AS cost
    FROM admission_fact_rows
    GROUP BY no_uf, nu_ano, ROLLUP (desc_doenca)
), changes AS (
    SELECT
        y.no_uf,
        y.nu_ano,
        y.desc_doenca IS NULL AS is_total,
        y.cost - p.cost AS in_all,
        (y.n - p.n) * (p.cost::DOUBLE / p.n) AS by_volume
    FROM totals AS y
    JOIN totals AS p ON p.no_uf IS NOT DISTINCT FROM y.no_uf
        AND p.desc_doenca IS NOT DISTINCT FROM y.desc_doenca
        AND p.nu_ano = y.nu_ano - 1
    WHERE p.n > 0
)
SELECT
    no_uf,
    nu_ano,
    (sum(in_all) FILTER (is_total))::DECIMAL(20, 2) AS cost_change,
    sum(by_volume) FILTER (is_total) AS volume_effect,
    coalesce(sum(in_all - by_volume) FILTER (NOT is_total), 0) AS price_effect,
    cost_change - volume_effect - price_effect AS mix_effect
FROM changes
GROUP BY no_uf, nu_ano
HAVING cost_change IS NOT NULL
