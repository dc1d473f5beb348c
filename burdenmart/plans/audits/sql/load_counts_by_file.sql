-- uses: flagged_landing
WITH counts AS (
    SELECT
        file_group, file_uf, file_year, file_month,
        count(*) AS n,
        count(*) FILTER (primary_matches) AS n_primary,
        count(*) FILTER (secondary_matches AND NOT primary_matches) AS n_secondary
    FROM flagged_landing
    GROUP BY ALL
), files AS (
    SELECT DISTINCT file_group, file_uf, file_year, file_month, true AS in_list FROM sih_files
)
SELECT
    file_group, file_uf, file_year, file_month,
    coalesce(in_list, false) AS listed,
    coalesce(n, 0) AS rows_read,
    coalesce(n_primary, 0) AS by_primary,
    coalesce(n_secondary, 0) AS by_secondary_only,
    (n_primary + n_secondary) / n AS kept_share
FROM counts
FULL JOIN files USING (file_group, file_uf, file_year, file_month)
