-- What the population load stores, apart from the load time.
-- uses: parsed_payloads
WITH sound AS (
    SELECT fetch_id FROM parsed_payloads GROUP BY fetch_id HAVING count(records) = count(*)
), latest AS (
    SELECT unnest(records) AS record
    FROM parsed_payloads
    WHERE fetch_id = (SELECT max(fetch_id) FROM sound)
)
SELECT
    record ->> 'D1C' AS d1c,
    record ->> 'D1N' AS d1n,
    record ->> 'D2C' AS d2c,
    record ->> 'V' AS v,
    record ->> 'MN' AS mn,
    record ->> 'D3C' AS d3c
FROM latest
