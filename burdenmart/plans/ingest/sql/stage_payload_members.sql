-- uses: parsed_payloads
WITH sound AS (
    SELECT fetch_id FROM parsed_payloads GROUP BY fetch_id HAVING count(records) = count(*)
), latest AS (
    SELECT payload_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
    FROM parsed_payloads
    WHERE fetch_id = (SELECT max(fetch_id) FROM sound)
), members AS (
    SELECT payload_id, record_no, member.key AS member_name, member.value ->> '$' AS member_value
    FROM latest, json_each(record) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY payload_id, record_no, member.key)
)
SELECT payload_id, record_no, member_name, member_value
FROM latest
CROSS JOIN (SELECT DISTINCT member_name FROM members)
LEFT JOIN members USING (payload_id, record_no, member_name)
