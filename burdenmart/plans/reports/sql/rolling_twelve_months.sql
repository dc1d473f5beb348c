-- uses: both_facts
WITH monthly AS (
    SELECT
        no_uf,
        make_date(nu_ano, nu_mes, 1) AS first_day,
        sum(qt_internacoes) AS n,
        sum(nu_populacao_estimada) AS person_months
    FROM both_facts
    WHERE nu_ano BETWEEN 2011 AND 2021 AND nu_mes BETWEEN 1 AND 12
    GROUP BY ALL
), windows AS (
    SELECT DISTINCT
        no_uf,
        unnest(generate_series(DATE '2011-12-01', DATE '2021-12-01', INTERVAL 1 MONTH))
            AS last_month
    FROM monthly
    WHERE n IS NOT NULL
)
SELECT
    w.no_uf,
    year(last_month)::INT AS nu_ano,
    month(last_month)::INT AS nu_mes,
    coalesce(sum(n), 0)::BIGINT AS admissions,
    coalesce(sum(person_months), 0) / 12 AS person_years,
    100000 * admissions / nullif(person_years, 0) AS admission_rate
FROM windows AS w
LEFT JOIN monthly AS m ON m.no_uf IS NOT DISTINCT FROM w.no_uf
    AND first_day BETWEEN last_month - INTERVAL 11 MONTH AND last_month
GROUP BY w.no_uf, last_month
