-- uses: personal_stays
WITH survived AS (
    SELECT
        *,
        EXISTS (
            SELECT 1 FROM personal_stays AS later
            WHERE later.nasc = s.nasc AND later.sexo = s.sexo AND later.munic_res = s.munic_res
                AND later.admitted - s.admitted - s.days BETWEEN 1 AND 30
        ) AS came_back
    FROM personal_stays AS s
    WHERE NOT is_fatal
)
SELECT
    year(admitted)::INT AS admission_year,
    left(munic_res, 2) AS state_code,
    count(*) AS n_stays,
    count(*) FILTER (came_back) AS n_readmitted,
    avg(came_back::INT) AS readmitted_share
FROM survived
GROUP BY ALL
