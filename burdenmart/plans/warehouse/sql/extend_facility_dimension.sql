-- uses: dim_facility, kept_landing
WITH added AS (
    SELECT cnes AS cd_cnes, if(starts_with(munic_mov, '530'), 'DF', place_state) AS no_uf
    FROM (SELECT DISTINCT cnes, munic_mov FROM kept_landing WHERE cnes IS NOT NULL)
    LEFT JOIN parsed_estimates ON cd_municipio = munic_mov
    EXCEPT
    SELECT cd_cnes, no_uf FROM dim_facility
), members AS (
    SELECT cd_cnes, no_uf, false AS is_new FROM dim_facility
    UNION ALL
    SELECT cd_cnes, no_uf, true FROM added
)
SELECT row_number() OVER (ORDER BY is_new, cd_cnes, no_uf NULLS LAST) AS sk_estabelecimento, *
FROM members
