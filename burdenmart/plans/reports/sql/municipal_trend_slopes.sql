-- uses: both_facts
WITH points AS (
    SELECT
        cd_municipio,
        nu_ano,
        1200000 * coalesce(sum(qt_internacoes), 0) / sum(nu_populacao_estimada) AS rate
    FROM both_facts
    GROUP BY cd_municipio, nu_ano
    HAVING sum(nu_populacao_estimada) > 0
)
SELECT
    cd_municipio,
    count(*) AS n_years,
    avg(rate) AS mean_rate,
    if(abs(regr_slope(rate, nu_ano)) < 1e-9, 0, regr_slope(rate, nu_ano)) AS slope
FROM points
GROUP BY cd_municipio
HAVING n_years >= 3
