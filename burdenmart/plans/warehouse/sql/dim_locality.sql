-- uses: parsed_estimates
WITH members AS (
    SELECT DISTINCT
        cd_municipio,
        if(starts_with(cd_municipio, '530'), 'Brasília', place_name) AS no_municipio,
        if(starts_with(cd_municipio, '530'), 'DF', place_state) AS no_uf
    FROM (SELECT DISTINCT munic_res AS cd_municipio FROM raw_sih WHERE munic_res IS NOT NULL)
    LEFT JOIN parsed_estimates USING (cd_municipio)
)
SELECT
    row_number() OVER (ORDER BY cd_municipio, no_municipio NULLS LAST, no_uf NULLS LAST)
        AS sk_localidade,
    *
FROM members
