WITH RECURSIVE flows AS (
    SELECT munic_res, munic_mov, count(*) AS n
    FROM raw_sih
    WHERE regexp_full_match(munic_res, '[0-9]{6}') AND regexp_full_match(munic_mov, '[0-9]{6}')
    GROUP BY ALL
), places AS (
    SELECT code, sum(n)::BIGINT AS n_treated
    FROM (SELECT munic_mov AS code, n FROM flows UNION ALL SELECT munic_res, 0 FROM flows)
    GROUP BY code
), destinations AS (
    SELECT munic_res AS code, first(munic_mov ORDER BY n DESC, munic_mov) AS destination
    FROM flows
    WHERE munic_res <> munic_mov
    GROUP BY munic_res
), forest AS (
    SELECT own.*, if(other.n_treated > own.n_treated, destination, NULL) AS parent
    FROM places AS own
    LEFT JOIN destinations ON destinations.code = own.code
    LEFT JOIN places AS other ON other.code = destination
), descent AS (
    SELECT *, code AS hub, 0 AS hops FROM forest WHERE parent IS NULL
    UNION ALL
    SELECT forest.*, hub, hops + 1 FROM forest JOIN descent ON forest.parent = descent.code
)
SELECT code AS cd_municipio, n_treated, parent AS parent_code, hub AS hub_code, hops FROM descent
