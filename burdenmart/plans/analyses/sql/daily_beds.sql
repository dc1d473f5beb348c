-- uses: parsed_admissions
WITH stays AS (
    SELECT DISTINCT * EXCLUDE (data_carga)
    FROM parsed_admissions
    WHERE cnes IS NOT NULL AND admitted IS NOT NULL AND stay_days >= 0
), nights AS (
    SELECT
        cnes,
        admitted + unnest(range(least(greatest(stay_days, 1), DATE '2022-01-01' - admitted)))::INT
            AS occupied
    FROM stays
), days AS (
    SELECT cnes, occupied, count(*) AS beds FROM nights WHERE year(occupied) >= 2011 GROUP BY ALL
)
SELECT
    cnes AS cd_cnes,
    year(occupied)::INT AS nu_ano,
    sum(beds)::BIGINT AS bed_days,
    max(beds) AS peak_beds,
    first(occupied ORDER BY beds DESC, occupied) AS peak_day
FROM days
GROUP BY ALL
