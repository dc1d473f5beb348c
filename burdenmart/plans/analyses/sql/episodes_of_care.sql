-- uses: personal_stays
WITH openings AS (
    SELECT nasc, sexo, munic_res, admitted, admitted AS opened
    FROM personal_stays AS s
    WHERE NOT EXISTS (
        SELECT 1 FROM personal_stays AS earlier
        WHERE earlier.nasc = s.nasc AND earlier.sexo = s.sexo AND earlier.munic_res = s.munic_res
            AND s.admitted - earlier.admitted BETWEEN 1 AND coalesce(earlier.known_days, 0) + 1
            AND NOT EXISTS (
                SELECT 1 FROM personal_stays AS death
                WHERE death.nasc = s.nasc AND death.sexo = s.sexo AND death.munic_res = s.munic_res
                    AND death.is_fatal
                    AND death.admitted >= earlier.admitted AND death.admitted < s.admitted
            )
    )
), episodes AS (
    SELECT
        munic_res,
        opened,
        count(*) AS n,
        if(count(known_days) = count(*), max(admitted - opened + known_days), NULL) AS length,
        bool_or(is_fatal) AS is_fatal
    FROM personal_stays
    ASOF JOIN openings USING (nasc, sexo, munic_res, admitted)
    GROUP BY nasc, sexo, munic_res, opened
)
SELECT
    year(opened)::INT AS admission_year,
    left(munic_res, 2) AS state_code,
    sum(n)::BIGINT AS n_stays,
    count(*) AS n_episodes,
    count(*) FILTER (is_fatal) AS n_fatal,
    avg(length) AS mean_days,
    100 * n_fatal / n_episodes AS lethality
FROM episodes
GROUP BY admission_year, state_code
