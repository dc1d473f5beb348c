-- uses: study_admissions
WITH ordered AS (
    SELECT
        nu_ano,
        gross_cost AS x,
        row_number() OVER (PARTITION BY nu_ano ORDER BY gross_cost) AS i,
        count(*) OVER (PARTITION BY nu_ano) AS n
    FROM study_admissions
    WHERE gross_cost > 0
)
SELECT
    nu_ano,
    n AS n_rows,
    sum(x)::DECIMAL(20, 2) AS gross_cost,
    (sum(x) FILTER (i > n - ceil(n / 100)))::DOUBLE / sum(x) AS top_1_share,
    (sum(x) FILTER (i > n - ceil(n / 10)))::DOUBLE / sum(x) AS top_10_share,
    sum((2 * i - n - 1) * x)::DOUBLE / n / sum(x) AS gini
FROM ordered
GROUP BY nu_ano, n
