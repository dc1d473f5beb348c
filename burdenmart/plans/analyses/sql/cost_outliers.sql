-- uses: study_admissions
WITH billed AS (
    SELECT * FROM study_admissions WHERE gross_cost > 0 AND diag_princ IS NOT NULL
), quartiles AS (
    SELECT
        nu_ano,
        category,
        list(gross_cost ORDER BY gross_cost)[(count(*) + 3) // 4] AS lower_quartile,
        list(gross_cost ORDER BY gross_cost)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM billed
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT
    nu_ano, category, n_aih, cnes, gross_cost,
    (upper_quartile + 3 * (upper_quartile - lower_quartile))::DECIMAL(15, 2) AS upper_fence
FROM billed
JOIN quartiles USING (nu_ano, category)
WHERE gross_cost > upper_fence
