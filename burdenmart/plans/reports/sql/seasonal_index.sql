-- uses: admission_fact_rows
WITH counts AS (
    SELECT desc_doenca, nu_ano, nu_mes, sum(qt_internacoes) AS n
    FROM admission_fact_rows
    WHERE nu_mes BETWEEN 1 AND 12
    GROUP BY ALL
), ratios AS (
    SELECT
        desc_doenca,
        nu_mes,
        coalesce(n, 0) / nullif(avg(coalesce(n, 0)) OVER (PARTITION BY desc_doenca, nu_ano), 0)
            AS ratio
    FROM (SELECT DISTINCT desc_doenca, nu_ano FROM counts)
    JOIN (SELECT DISTINCT nu_ano, nu_mes FROM counts) USING (nu_ano)
    LEFT JOIN counts USING (desc_doenca, nu_ano, nu_mes)
)
SELECT desc_doenca, nu_mes, count(*) AS n_years, avg(ratio) AS seasonal_index
FROM ratios
WHERE ratio IS NOT NULL
GROUP BY ALL
