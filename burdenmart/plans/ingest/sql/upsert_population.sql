-- uses: parsed_estimates, staged_population_fields
WITH sides AS (
    SELECT d1c, nu_ano, population AS stored, NULL AS fetched FROM parsed_estimates
    UNION ALL
    SELECT
        d1c,
        nullif(regexp_extract(d2c, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::INT,
        NULL,
        nullif(regexp_extract(v, '^ *([+-]?[0-9]{1,9}) *$', 1), '')::BIGINT
    FROM staged_population_fields
)
SELECT
    d1c,
    nu_ano,
    max(stored) AS old_population,
    coalesce(max(fetched), max(stored)) AS population,
    CASE
        WHEN max(stored) IS NULL THEN 'inserted'
        WHEN max(fetched) IS NULL THEN 'kept'
        WHEN max(stored) = max(fetched) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM sides
WHERE d1c IS NOT NULL AND nu_ano IS NOT NULL AND coalesce(stored, fetched) IS NOT NULL
GROUP BY d1c, nu_ano
