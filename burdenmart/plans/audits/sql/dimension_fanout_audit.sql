-- uses: study_admissions, dim_locality, dim_facility
WITH members AS (
    SELECT 'locality' AS dimension_name, cd_municipio AS code FROM dim_locality
    UNION ALL
    SELECT 'facility', cd_cnes FROM dim_facility
), shared AS (
    SELECT dimension_name, code, count(*) AS n_members
    FROM members
    GROUP BY ALL
    HAVING n_members > 1
), uses AS (
    SELECT unnest(['locality', 'facility']) AS dimension_name, unnest([munic_res, cnes]) AS code
    FROM study_admissions
    WHERE nu_mes IS NOT NULL AND munic_res IS NOT NULL AND diag_princ IS NOT NULL
        AND cnes IS NOT NULL
)
SELECT
    dimension_name,
    code,
    n_members,
    count(uses.code) AS n_rows,
    n_rows * (n_members - 1) AS extra_rows
FROM shared
LEFT JOIN uses USING (dimension_name, code)
GROUP BY dimension_name, code, n_members
