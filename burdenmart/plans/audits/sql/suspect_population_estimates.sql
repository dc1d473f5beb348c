-- uses: parsed_estimates
WITH yearly AS (
    SELECT cd_municipio, nu_ano, min(population) AS lowest, max(population) AS highest
    FROM parsed_estimates
    WHERE d1c IS NOT NULL AND nu_ano IS NOT NULL AND population IS NOT NULL
    GROUP BY ALL
)
SELECT
    y.*,
    p.highest AS previous_highest,
    100 * (y.highest - p.highest) / nullif(p.highest, 0) AS change
FROM yearly AS y
LEFT JOIN yearly AS p ON p.cd_municipio = y.cd_municipio AND p.nu_ano = y.nu_ano - 1
WHERE y.lowest < y.highest OR abs(change) > 10
