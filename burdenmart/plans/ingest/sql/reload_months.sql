-- uses: parsed_admissions, kept_landing
WITH used AS (
    SELECT nu_ano, nu_mes, true AS replaced, gross_cost
    FROM kept_landing
    WHERE nu_ano = file_year AND nu_mes = file_month
), result AS (
    SELECT * FROM used
    UNION ALL
    SELECT nu_ano, nu_mes, false, gross_cost
    FROM parsed_admissions ANTI JOIN used USING (nu_ano, nu_mes)
)
SELECT nu_ano, nu_mes, replaced, count(*) AS n_rows, sum(gross_cost)::DECIMAL(20, 2) AS gross_cost
FROM result
GROUP BY ALL
