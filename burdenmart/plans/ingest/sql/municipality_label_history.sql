-- uses: parsed_estimates
WITH yearly AS (
    SELECT cd_municipio, nu_ano, min(trim(d1n, ' ')) AS label
    FROM parsed_estimates
    WHERE d1c IS NOT NULL AND d1n IS NOT NULL AND nu_ano IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM yearly
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY cd_municipio ORDER BY nu_ano)
)
SELECT
    cd_municipio,
    (row_number() OVER by_year)::INT AS version_no,
    label,
    nu_ano AS first_year,
    lead(nu_ano) OVER by_year - 1 AS last_year
FROM changes
WINDOW by_year AS (PARTITION BY cd_municipio ORDER BY nu_ano)
