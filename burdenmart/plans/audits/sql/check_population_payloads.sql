-- uses: parsed_payloads
WITH tallies AS (
    SELECT
        payload_id,
        count(*) FILTER (regexp_full_match(record ->> 'V', ' *[+-]?[0-9]{1,9} *')) AS n_with_value,
        count(DISTINCT (record ->> 'D1C', record ->> 'D2C')) AS n_pairs
    FROM (SELECT payload_id, unnest(records) AS record FROM parsed_payloads)
    GROUP BY payload_id
)
SELECT
    payload_id,
    fetch_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'no_answer'
        WHEN records IS NULL THEN 'malformed'
        WHEN len(records) = 0 THEN 'empty'
        ELSE 'ok'
    END AS verdict,
    len(records) AS n_records,
    len(records) - coalesce(n_with_value, 0) AS n_without_value,
    len(records) - coalesce(n_pairs, 0) AS n_repeated,
    bool_and(records IS NOT NULL) OVER (PARTITION BY fetch_id) AS fetch_usable
FROM parsed_payloads
LEFT JOIN tallies USING (payload_id)
