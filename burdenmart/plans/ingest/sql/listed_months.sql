-- The months of accepted bills that the file list has, and whether each can be loaded.
SELECT
    file_year,
    file_month,
    count(*) AS n_files,
    NOT bool_or(damaged) AND coalesce(bool_or(list_contains(field_names, 'DIAG_PRINC')), false)
        AS is_sound
FROM sih_files
WHERE file_group = 'RD' AND file_year BETWEEN 2011 AND 2013 AND file_month BETWEEN 1 AND 12
GROUP BY ALL
