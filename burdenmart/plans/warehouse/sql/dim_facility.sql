-- uses: parsed_estimates
WITH members AS (
    SELECT DISTINCT cnes AS cd_cnes, if(starts_with(munic_mov, '530'), 'DF', place_state) AS no_uf
    FROM (SELECT DISTINCT cnes, munic_mov FROM raw_sih WHERE cnes IS NOT NULL)
    LEFT JOIN parsed_estimates ON cd_municipio = munic_mov
)
SELECT row_number() OVER (ORDER BY cd_cnes, no_uf NULLS LAST) AS sk_estabelecimento, *
FROM members
