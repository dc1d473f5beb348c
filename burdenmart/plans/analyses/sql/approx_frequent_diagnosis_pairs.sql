SELECT
    left(diag_princ, 3) AS primary_category,
    left(diag_secun, 3) AS secondary_category,
    count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS n_total
FROM sih_landing
WHERE file_group = 'RD'
    AND regexp_matches(diag_princ, '^[A-Z][0-9]{2}')
    AND regexp_matches(diag_secun, '^[A-Z][0-9]{2}')
GROUP BY primary_category, secondary_category
QUALIFY estimated_rows * 1000 >= n_total
