-- uses: parsed_admissions
SELECT row_number() OVER (ORDER BY cd_cid) AS sk_diagnostico, *
FROM (SELECT DISTINCT diag_princ AS cd_cid, desc_doenca, nu_fap FROM parsed_admissions)
WHERE cd_cid IS NOT NULL
