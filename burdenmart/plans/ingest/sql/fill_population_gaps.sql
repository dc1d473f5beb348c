-- uses: parsed_estimates
WITH known AS (
    SELECT cd_municipio, nu_ano, max(population)::DOUBLE AS size
    FROM parsed_estimates
    WHERE d1c IS NOT NULL AND population IS NOT NULL AND nu_ano BETWEEN 2011 AND 2021
    GROUP BY ALL
), years AS (
    SELECT DISTINCT cd_municipio, unnest(range(2011, 2022))::INT AS nu_ano FROM known
)
SELECT
    y.cd_municipio,
    y.nu_ano,
    CASE
        WHEN a.nu_ano > b.nu_ano
        THEN b.size + (a.size - b.size) * (y.nu_ano - b.nu_ano) / (a.nu_ano - b.nu_ano)
        ELSE coalesce(b.size, a.size)
    END AS population,
    CASE
        WHEN a.nu_ano = b.nu_ano THEN 'given'
        WHEN a.nu_ano > b.nu_ano THEN 'interpolated'
        ELSE 'carried'
    END AS basis
FROM years AS y
ASOF LEFT JOIN known AS b ON y.cd_municipio = b.cd_municipio AND y.nu_ano >= b.nu_ano
ASOF LEFT JOIN known AS a ON y.cd_municipio = a.cd_municipio AND y.nu_ano <= a.nu_ano
