-- uses: parsed_admissions
WITH counts AS (
    SELECT
        date_trunc('month', admitted)::DATE AS admission_month,
        date_diff('month', admitted, try(make_date(nu_ano, nu_mes, 1)))::INT AS delay_months,
        count(*) AS n_rows
    FROM parsed_admissions
    WHERE nu_ano BETWEEN 1900 AND 2099 AND nu_mes BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT
    *,
    sum(n_rows) OVER (PARTITION BY admission_month ORDER BY delay_months)
        / sum(n_rows) OVER (PARTITION BY admission_month) AS reported_share
FROM counts
WHERE delay_months >= 0
