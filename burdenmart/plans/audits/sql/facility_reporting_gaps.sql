-- uses: parsed_admissions
WITH monthly AS (
    SELECT
        cnes AS cd_cnes,
        make_date(nu_ano, nu_mes, 1) AS first_day,
        count(*) AS n_rows,
        dense_rank() OVER (ORDER BY nu_ano, nu_mes) AS place
    FROM parsed_admissions
    WHERE cnes IS NOT NULL AND nu_ano BETWEEN 2011 AND 2021 AND nu_mes BETWEEN 1 AND 12
    GROUP BY cnes, nu_ano, nu_mes
)
SELECT
    cd_cnes,
    first_day AS last_reported,
    lead(first_day) OVER in_time AS next_reported,
    coalesce(lead(place) OVER in_time, max(place) OVER () + 1) - place - 1 AS silent_months,
    silent_months * sum(n_rows) OVER facility
        / (max(place) OVER facility - min(place) OVER facility + 1) AS expected_rows
FROM monthly
WINDOW facility AS (PARTITION BY cd_cnes), in_time AS (PARTITION BY cd_cnes ORDER BY place)
QUALIFY expected_rows >= 5
