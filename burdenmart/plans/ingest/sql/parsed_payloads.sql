-- Each answer with its records after the header; null unless it is a sound array of objects.
-- json_valid lets trailing commas, NaN and Infinity pass, so they are looked for outside strings.
WITH parsed AS (
    SELECT
        *,
        regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g') AS skeleton,
        CASE WHEN json_valid(body) AND NOT regexp_matches(skeleton, '(?i),\s*[\]}]|nan|inf') THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
        END AS elements
    FROM ibge_payloads
)
SELECT
    payload_id,
    fetch_id,
    http_status,
    CASE
        WHEN http_status = 200 AND len([e FOR e IN elements IF json_type(e) <> 'OBJECT']) = 0
        THEN elements[2:]
    END AS records
FROM parsed
