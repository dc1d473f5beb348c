-- uses: parsed_admissions
SELECT
    date_trunc('week', admitted)::DATE AS week_start,
    left(munic_res, 2) AS state_code,
    count(*) FILTER (waited BETWEEN 0 AND 180) AS n_on_time,
    count(*) FILTER (waited > 180) AS n_late,
    count(*) FILTER (waited < 0) AS n_early,
    count(*) FILTER (waited BETWEEN 0 AND 180 AND death_flag = 1) AS deaths
FROM (SELECT *, data_carga::DATE - admitted AS waited FROM parsed_admissions)
WHERE admitted IS NOT NULL
GROUP BY ALL
