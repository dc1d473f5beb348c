-- uses: both_facts
WITH places AS (
    SELECT
        cd_municipio,
        coalesce(sum(qt_internacoes), 0)::BIGINT AS a,
        sum(nu_populacao_estimada) / 12 AS p
    FROM both_facts
    GROUP BY cd_municipio
    HAVING p > 0
), centred AS (
    SELECT *, a / p AS r, sum(a) OVER () / sum(p) OVER () AS m FROM places
), spread AS (
    SELECT *, greatest(sum(p * (r - m) ** 2) OVER () / sum(p) OVER () - m / avg(p) OVER (), 0) AS b
    FROM centred
)
SELECT
    cd_municipio,
    a AS admissions,
    p AS person_years,
    100000 * r AS crude_rate,
    100000 * (m + if(b = 0, 0, b / (b + m / p)) * (r - m)) AS smoothed_rate
FROM spread
