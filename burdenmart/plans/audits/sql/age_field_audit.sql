-- uses: parsed_admissions
WITH aged AS (
    SELECT
        *,
        CASE WHEN born <= admitted THEN
            year(admitted) - year(born) - (strftime(admitted, '%m%d') < strftime(born, '%m%d'))::INT
        END AS true_age
    FROM parsed_admissions
)
SELECT
    nu_ano,
    cod_idade,
    count(*) AS n_rows,
    count(true_age) AS n_dated,
    count(true_age) FILTER (nu_idade IS DISTINCT FROM true_age) AS n_differing,
    count(*) FILTER (nu_idade >= 35 AND true_age < 35) AS wrongly_included,
    count(*) FILTER (coalesce(nu_idade, 0) < 35 AND true_age >= 35) AS wrongly_excluded
FROM aged
GROUP BY ALL
