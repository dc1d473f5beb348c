-- uses: flagged_landing, listed_months
WITH months AS (
    SELECT (2011 + i // 12)::INT AS file_year, (i % 12 + 1)::INT AS file_month
    FROM range(36) AS t (i)
), counts AS (
    SELECT
        file_year,
        file_month,
        count(*) AS n_read,
        count(*) FILTER (primary_matches OR secondary_matches) AS n_kept
    FROM flagged_landing
    JOIN listed_months USING (file_year, file_month)
    WHERE file_group = 'RD' AND is_sound
    GROUP BY ALL
)
SELECT
    file_year,
    file_month,
    coalesce(listed_months.n_files, 0) AS n_files,
    CASE
        WHEN is_sound IS NULL THEN 'missing'
        WHEN NOT is_sound THEN 'failed'
        WHEN n_kept > 0 THEN 'loaded'
        ELSE 'empty'
    END AS outcome,
    coalesce(n_read, 0) AS rows_read,
    coalesce(n_kept, 0) AS rows_kept
FROM months
LEFT JOIN listed_months USING (file_year, file_month)
LEFT JOIN counts USING (file_year, file_month)
